"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule; a policy is a named set of rules, so judging by
another policy, or asking what a rule alone rejects, only reads bits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Rule name to the condition under which a document fails; a rule's bit is its place. Only add at the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 5 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "long_words": "word_chars > 20 * n_words",
}
BASE = ("few_words", "repeated_words")
#: Versions of the policy stay as they were, so that earlier verdicts can be repeated.
POLICIES: dict[str, tuple[str, ...]] = {"base": BASE, "2024-1": tuple(RULES)}
CURRENT = "2024-1"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def _repeat_words(words: str) -> list[tuple[str, Column]]:
    """Steps that count the words inside three-word windows occurring twice or more."""
    windows = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(3))).alias("window"), i.alias("at"))))

    def repeated(entry: Column, i: Column) -> Column:
        same = [F.coalesce(F.get("_windows", i + k)["window"] == entry["window"], F.lit(False)) for k in (-1, 1)]
        return same[0] | same[1]

    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))
    covered = F.aggregate(
        "_places", start,
        lambda seen, at: F.struct((at + 3).alias("end"), (seen["total"] + at + 3 - F.greatest(seen["end"], at)).alias("total")),
        lambda seen: seen["total"])
    return [("_windows", F.sort_array(windows)),
            ("_places", F.sort_array(F.transform(F.filter("_windows", repeated), lambda entry: entry["at"]))),
            ("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))]


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds the measurements that the rules use; columns of those names are replaced."""
    text = F.coalesce(text_column, F.lit(""))
    has_word = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\f\r"))) > 0)
    steps = [
        ("_words", F.array_remove(F.split(text, SPACE), "")),
        ("_lines", has_word),
        ("n_words", F.size("_words").cast("long")),
        ("word_chars", F.aggregate("_words", F.lit(0).cast("long"), lambda n, word: n + F.length(word))),
        ("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long")),
        ("n_lines", F.size("_lines").cast("long")),
        ("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")),
        *_repeat_words("_words"),
    ]
    for name, value in steps:
        docs = docs.withColumn(name, value)
    return docs.drop("_words", "_lines", "_windows", "_places")


def ledger(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with measurements and ``failures``, the bits of all failed rules.

    A null or empty text has no words and fails for having few."""
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, condition in enumerate(RULES.values())]
    return measure(docs, text_column).withColumn("failures", reduce(Column.bitwiseOR, bits).cast("long"))


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def fails(rules: tuple[str, ...]) -> Column:
    """Whether a ledger row fails any of the rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(rules))) != 0


def ablation(rows: DataFrame, policy: str = CURRENT) -> DataFrame:
    """What each rule of a policy rejects: (rule, n_failed, n_only), in one pass over a ledger.

    ``n_only`` counts documents that leaving out the rule would keep."""
    rules = POLICIES[policy]
    failed = F.col("failures").bitwiseAND(F.lit(mask(rules)))
    counts = rows.groupBy(failed.alias("failures")).count()  # at most 2 ** rules rows
    per_rule = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(mask((rule,))).cast("long").alias("bit")) for rule in rules]))
    return (counts.select("failures", "count", per_rule.alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(F.col("failures").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("n_only")))


def quality_report(docs: DataFrame, policy: str = CURRENT) -> DataFrame:
    """Every document's measurements, failure bits and verdict; repeated rows and null ids stay."""
    failed = fails(BASE)
    return ledger(docs.select("doc_id", "text")).select(
        "doc_id", *MEASURES[:5], failed.alias("base_failed"), (~failed & ~fails(POLICIES[policy])).alias("kept"),
        "n_lines", "failures")


def keep_good(docs: DataFrame, policy: str = CURRENT) -> DataFrame:
    """The documents that pass a policy, with their own columns."""
    own = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc")
    judged = ledger(docs.select(own, F.col("text").alias("text")))
    # A plain filter would be moved below the measurements and repeat them for every condition.
    passed = F.when(~fails((*BASE, *POLICIES[policy])), F.array("doc"))
    return judged.select(F.explode(passed).alias("doc")).select("doc.*")
