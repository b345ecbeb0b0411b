"""Secret scan: credentials in texts, judged by how widely each value is copied.

Patterns propose candidates. A value that turns up under many sources is a
copied example; one that a single owner uses looks live. Ownership is counted
over the whole corpus before any candidate is judged.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyrocast.llm.columns import unused_name
from pyrocast.sources.stored import stored

ASSIGNED = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGNED_HINTS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
SHORTEST_OPAQUE = 24
#: Long strings of letters and digits that only their rarity makes suspicious.
OPAQUE = re.compile(r"(?a)(?<![\w+/=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{%d,}" % SHORTEST_OPAQUE)
#: Kinds in the order in which equal starts are listed. All but the last are secrets by their shape alone.
KINDS = ("assign", "access", "hex", "opaque")
CANDIDATE = "array<struct<start:long,kind:int,end:long,value:binary>>"
# Sources from which on a value counts as a copied example.
COMMON_SOURCES = 5
PLACEHOLDER = "[secret]"


def candidates(text: str | None) -> list[tuple[int, int, int, bytes]]:
    """Candidates of a text as (start, kind, end, digest of the value), positions in code points."""
    found = []
    if not text:
        return found
    lower = text.lower()
    if any(hint in lower for hint in _ASSIGNED_HINTS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    if max(map(len, text.split()), default=0) >= SHORTEST_OPAQUE:  # the other kinds hold no space
        found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
        known = [(start, end) for start, _, end, _ in found]
        found += [(m.start(), 3, m.end(), m[0]) for m in OPAQUE.finditer(text)
                  if not any(start < m.end() and m.start() < end for start, end in known)]
    return [(start, kind, end, hashlib.sha256(value.encode()).digest()[:16]) for start, kind, end, value in sorted(found)]


def _find(texts: pd.Series) -> pd.Series:
    return pd.Series([[dict(zip(("start", "kind", "end", "value"), c)) for c in candidates(text)] for text in texts], dtype=object)


def judged_candidates(docs: DataFrame, source_column: str = "source", common_sources: int = COMMON_SOURCES) -> DataFrame:
    """One row per input row: doc_id, text_hash and ``found``, its candidates each with ``common``.

    A value's sources are counted over all texts; rows without a source count as one source.
    Opaque strings that are common are no secrets and are left out.
    """
    texts = docs.select("doc_id", F.col(source_column).alias("source"), F.xxhash64("text").alias("text_hash"),
                        F.pandas_udf(_find, CANDIDATE)("text").alias("found"))
    rows = stored(texts.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    each = rows.select("row", "source", F.explode("found").alias("c"))
    owners = (each.select(F.col("c.value").alias("value"), "source").distinct()
              .groupBy("value").agg(F.count(F.lit(1)).alias("sources")))
    judged = (each.withColumn("value", F.col("c.value")).join(owners, "value")
              .withColumn("common", F.col("sources") >= common_sources)
              .where(~F.col("common") | (F.col("c.kind") < KINDS.index("opaque")))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("c.start", "c.kind", "c.end", "common"))).alias("found")))
    return rows.drop("found").join(judged, "row", "left").drop("row", "source")


def _spans(found: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.coalesce(F.concat_ws(",", F.transform(
        found, lambda c: F.concat_ws(":", F.get(names, c["kind"]), c["start"].cast("string"), c["end"].cast("string")))), F.lit(""))


def _of_kind(kind: int):
    return lambda c: c["kind"] == kind


def _count(condition) -> Column:
    return F.coalesce(F.size(F.filter("found", condition)), F.lit(0)).cast("long")


def secret_report(docs: DataFrame, source_column: str = "source") -> DataFrame:
    """Secrets of every document: counts by kind, digest of the shape-based spans, all spans, and how many look live.

    A null or empty text has none. Repeated rows and null ids stay; other columns are ignored.
    """
    base = F.filter("found", lambda c: c["kind"] < KINDS.index("opaque"))
    by_kind = [_count(_of_kind(k)).alias(f"n_{name}") for k, name in enumerate(KINDS[:3])]
    return judged_candidates(docs, source_column).select(
        "doc_id", *by_kind, F.sha2(_spans(base), 256).alias("base_sha256"), _spans(F.col("found")).alias("spans"),
        _count(lambda c: ~c["common"]).alias("n_live"), _count(lambda c: c["common"]).alias("n_common"))


def _redact(texts: pd.Series, found: pd.Series) -> pd.Series:
    out = []
    for text, spans in zip(texts, found):
        if text is None:
            out.append(None)
            continue
        parts, at = [], 0
        for start, end in sorted((c["start"], c["end"]) for c in spans):
            if start >= at:
                parts += [text[at:start], PLACEHOLDER]
            at = max(at, end)
        out.append("".join([*parts, text[at:]]))
    return pd.Series(out, dtype=object)


def redact_secrets(docs: DataFrame, source_column: str = "source") -> DataFrame:
    """``docs`` with live-looking secrets replaced by a placeholder; copied examples stay.

    All rows and columns stay; n_chars, if there, follows the text."""
    columns = docs.columns
    doc, text_hash, secrets = (unused_name(docs, name) for name in ("_doc", "_hash", "_live"))
    live = (judged_candidates(docs, source_column)
            .select(F.col("doc_id").alias(doc), F.col("text_hash").alias(text_hash),
                    F.filter("found", lambda c: ~c["common"]).alias(secrets))
            .where(F.size(secrets) > 0).dropDuplicates([doc, text_hash]))
    joined = docs.join(live, F.col("doc_id").eqNullSafe(F.col(doc)) & (F.xxhash64("text") == F.col(text_hash)), "left")
    hit = F.col(secrets).isNotNull()
    # Only texts with secrets are handed to Python; the others stay where they are.
    redacted = F.pandas_udf(_redact, "string")(F.when(hit, F.col("text")), F.col(secrets))
    joined = joined.withColumn("text", F.when(hit, redacted).otherwise(F.col("text")))
    if "n_chars" in columns:
        joined = joined.withColumn("n_chars", F.when(hit, F.length("text").cast(docs.schema["n_chars"].dataType))
                                   .otherwise(F.col("n_chars")))
    return joined.select(*columns)
