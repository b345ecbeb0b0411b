import pytest
from pyspark.sql import functions as F

from pyrocast.schema import DETECTION_SCHEMA
from pyrocast.sources.detection_store import DetectionStore

# Made-up export files: ids, places and values are invented for the test.
FILE_A = [
    "\ufefffoco_id,data_pas,satelite,pais,estado,municipio,bioma,numero_dias_sem_chuva,precipitacao,"
    "risco_fogo,id_area_industrial,latitude,longitude,frp",
    "id1,2024-01-02 10:00:00,SAT,BR,S1,M1,B1,3,1.5,0.2,0,-10.5,-50.25,12.5",
    "",
    "id2,2024-01-02 11:00:00,SAT,BR,S1,M1,B1,NaN,,0.2,0,-10.5,-50.25,n/d",
    "id3,2024-01-02 11:00:00,SAT,BR,S1,M1,B1,1,2,0.2,0,-10.5,-50.25,7,extra",
    "foco_id,data_pas,satelite,pais,estado,municipio,bioma,numero_dias_sem_chuva,precipitacao,"
    "risco_fogo,id_area_industrial,latitude,longitude,frp",
    "id4,sem data,SAT,BR,S1,M1,B1,-999,NaN,0.2,7,-10.5,-50.25,-999",
]
FILE_B = [
    "foco_id,latitude,longitude,data_pas,satelite,estado,municipio,bioma,frp,risco_fogo,precipitacao,"
    "numero_dias_sem_chuva",
    '"id5","1.5","-2.5","2024-03-04 05:06:07","SAT","S2","SÃO ""X"", Y","B2","9.5","0.1","","4"',
    '"id6","1.5","-2.5","2024-03-04 05:06:07","S',
]


def _lines(spark):
    rows = [("a.csv", i + 1, line) for i, line in enumerate(FILE_A)]
    rows += [("b.csv", i + 1, line) for i, line in enumerate(FILE_B)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def _rows(store):
    return sorted(map(tuple, store.read().drop("ingested_at").fillna(-1.5).collect()), key=str)


def test_exports_are_loaded_once(spark, workdir):
    new = ["foco_id,frp,estado", "id1,1,new", "id8,2,first", "id8,3,second", ",4,none", "id9,5,x"]
    lines = _lines(spark).unionByName(spark.createDataFrame([("c.csv", i, line) for i, line in enumerate(new, 1)], "file_name string, line_no long, line string"))
    old = spark.createDataFrame([("id5", "kept", 1.0)], "detection_id string, state string, frp double")
    old = spark.createDataFrame([], DETECTION_SCHEMA).unionByName(old, allowMissingColumns=True)
    once, steps = (DetectionStore(spark, f"{workdir}/{name}") for name in ("once", "steps"))
    for store in (once, steps):
        store.add(old)
    once.load_exports(lines)
    rows = {r.detection_id: r for r in once.read().collect()}
    assert set(rows) == {"id1", "id4", "id5", "id8", "id9"} and once.read().count() == 5
    assert rows["id5"].state == "kept" and rows["id5"].ingested_at is None
    assert rows["id1"].source_file == "a.csv" and rows["id8"].state == "first" and rows["id8"].ingested_at is not None
    report = {r.file_name: (r.added, r.already_stored) for r in once.loaded_files().collect()}
    assert report == {"a.csv": (2, 0), "b.csv": (0, 1), "c.csv": (2, 2)}
    assert once.quarantine().where("reason = 'missing_id'").first().line_no == 5
    before = _rows(once)
    assert once.load_exports(lines) == 0 and _rows(once) == before
    for name in ("a.csv", "b.csv", "c.csv"):
        steps.load_exports(lines.where(f"file_name <= '{name}'"))
    assert _rows(steps) == before

    # An edited file is loaded again; a load that was stopped before it was recorded counts for nothing.
    steps.read().withColumn("detection_id", F.lit("lost")).write.parquet(f"{workdir}/steps/detections/stopped")
    assert _rows(steps) == before
    assert steps.load_exports(lines.where("file_name = 'c.csv'").unionByName(spark.createDataFrame([("c.csv", 7, "id10,1,z")], lines.schema))) == 1
    assert steps.read().count() == 6
