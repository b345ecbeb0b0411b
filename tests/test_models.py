"""Publishing, reloading and rescoring a small risk-map bundle."""

import datetime as dt
import math

import pytest
from pyrocast.operators.features import apply_encoder
from pyrocast.sources import bundle as B


def test_a_label_without_code_is_an_error(spark):
    encoder = spark.createDataFrame([("A", 0)], "biome string, code int")
    rows = spark.createDataFrame([("A",), (None,)], "biome string")
    assert sorted(map(str, (r.c for r in apply_encoder(rows, encoder, "biome", "c").collect()))) == ["0", "None"]
    with pytest.raises(Exception, match="without a code: B"):
        apply_encoder(spark.createDataFrame([("B",)], "biome string"), encoder, "biome", "c").collect()
