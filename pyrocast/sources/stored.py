"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from pyrocast.session import new_work_folder

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder of the shared work folder, and read again.

    It survives lost executors and cuts the lineage. The folder stays until it
    is discarded or the work folder is cleaned, since results may still be
    reading it.
    """
    spark = df.sparkSession
    folder = new_work_folder(spark, name)
    df.write.parquet(folder)
    table = spark.read.schema(df.schema).parquet(folder)
    _FOLDERS[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes tables that ``stored`` returned in this run, once nothing reads them any more."""
    for table in tables:
        if folder := _FOLDERS.pop(table, None):
            path, files = file_system(table.sparkSession, folder)
            files.delete(path, True)


def file_system(spark: SparkSession, folder: str):
    """Spark's own path object for ``folder`` and the file system that holds it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
