"""Properties: strict parsing agrees with Python, results ignore partitioning."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pyrocast.functions.calendar import parse_pass_time
from pyrocast.operators.cleaning import deduplicate_detections
from pyrocast.operators.rollups import daily_rollup, weekly_rollup
from pyrocast.schema import DAILY_KEYS, WEEKLY_KEYS
from pyrocast.sources.tables import read_detections


def _python_parse(text):
    if text is None or len(text) != 19 or not text.isascii():
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
candidates = st.one_of(
    st.builds(lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
              st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
              st.integers(0, 25), st.integers(0, 61), st.integers(0, 61)),
    st.builds(lambda a, b, c: f"{a}-{b}-{c} 10:00:00", digits, digits, digits),
    st.text(max_size=22),
)


@settings(max_examples=40, deadline=None)
@given(texts=st.lists(candidates, min_size=1, max_size=30))
def test_parse_agrees_with_strict_strptime(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_pass_time("s")).collect()]
    assert got == [_python_parse(t) for t in texts]


def _close(a, b, keys):
    """Same keys; every other column equal within 1e-9 (float sums depend on order)."""
    measures = [c for c in a.columns if c not in keys]
    joined = a.alias("a").join(b.alias("b"), [a[k].eqNullSafe(b[k]) for k in keys])
    if joined.count() != a.count() or a.count() != b.count():
        return False
    for c in measures:
        x, y = F.col(f"a.{c}"), F.col(f"b.{c}")
        if dict(a.dtypes)[c] == "double":
            bad = ~((x.isNull() & y.isNull()) | (F.abs(x - y) <= 1e-9 * F.greatest(F.lit(1.0), F.abs(y))))
        else:
            bad = ~x.eqNullSafe(y)
        if joined.where(bad).count():
            return False
    return True


def test_rollups_and_dedup_ignore_partitioning(spark, odd):
    d = read_detections(spark, odd)
    shuffled = d.repartition(13)
    assert _close(weekly_rollup(d), weekly_rollup(shuffled), WEEKLY_KEYS)
    assert _close(daily_rollup(d), daily_rollup(shuffled), DAILY_KEYS)
    a, b = deduplicate_detections(d), deduplicate_detections(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
