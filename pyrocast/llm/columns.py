"""Working columns beside a caller's own."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` is called so in any case."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name
