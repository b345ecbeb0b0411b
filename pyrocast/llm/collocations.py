"""Phrases whose words belong together, mined from all texts of each language.

Every word starts one window of up to ``LONGEST`` words, in lead columns w1 to
w4 that are padded at the end of a piece of text. Only these longest windows
are counted; a ROLLUP over the columns then sums them up to the counts of all
shorter phrases, since a phrase occurs as often as it starts a window.

Most long windows occur once, so a window also ends before the first pair or
triple of words that is too rare for any phrase sought. Those are told by
bitmaps of limited size: one may keep a rare run, never lose a frequent one, so
that counts of frequent phrases stay exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrocast.sources.stored import stored
from pyrocast.llm.words import hash_words, scramble, separators, text_bytes

LONGEST = 4
SCALE = 2_000_000
WINDOWS = "lang string, w1 string, w2 string, w3 string, w4 string, n long"

#: Signs and line ends at which a text falls into pieces, and what separates words.
BREAKS = separators(*((ord(sign), ord(sign)) for sign in ".,;:!?"), (0x0A, 0x0D))
BETWEEN = BREAKS | separators((0x20, 0x20), (0x09, 0x09))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

# Text bytes handled at a time, but for longer texts.
SLICE = 1 << 22
# Bits of a bitmap for each frequent run, and most bits: 128 MB.
RUN_BITS, MOST_BITS = 64, 1 << 30
BITMAP_BLOCK = 1 << 15
_NEXT = np.uint64(0x9E3779B97F4A7C15)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch of (lang, text) in parts of few text bytes."""
    ends = text_bytes(batch.column(1))[1][1:]
    at = 0
    while at < len(ends):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE, side="right")))
        yield batch.slice(at, to - at)
        at = to


def _ahead(values: np.ndarray, k: int) -> np.ndarray:
    """The values k places ahead; zeros beyond the end."""
    return np.append(values[k:], np.zeros(min(k, len(values)), values.dtype))


class _Text:
    """Words of some texts with the runs of two and more words that start at each.

    ``runs[k - 2]`` holds hashes of runs of k words and ``alive[k - 2]`` says
    which lie in one piece and, by the bitmaps given, may be frequent. There is
    one more length than bitmaps."""

    def __init__(self, batch: pa.RecordBatch, bitmaps: list[np.ndarray]):
        langs = batch.column(0).fill_null("und").dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        self.data, offsets = text_bytes(batch.column(1))
        words = hash_words(batch.column(1), BETWEEN)
        self.starts, self.ends, self.hashes = words.starts, words.ends, words.hashes
        self.lang = np.repeat(langs.indices.to_numpy(), np.diff(words.bounds))
        pieces = np.cumsum(BREAKS[self.data], dtype=np.int64)[self.starts] if len(self.starts) else self.starts
        follows = _ahead(pieces, 1) == pieces
        follows[words.bounds[1:][np.diff(words.bounds) > 0] - 1] = False
        salts = np.array([zlib.crc32(lang.encode()) for lang in self.langs], np.uint64)
        run, alive, self.runs, self.alive = self.hashes + salts[self.lang], follows, [], []
        for k in range(1, len(bitmaps) + 2):
            run = scramble(run * _NEXT + _ahead(self.hashes, k))
            if k > 1:
                alive = alive & _ahead(alive, 1)
            if k <= len(bitmaps):
                alive = alive & _marked(bitmaps[k - 1], run)
            self.runs.append(run)
            self.alive.append(alive)

    def words(self, at: np.ndarray, present: np.ndarray) -> pa.Array:
        """Lower-cased words by number; null where not ``present``."""
        lengths = np.where(present, self.ends[at] - self.starts[at], 0)
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        flat = np.arange(offsets[-1]) + np.repeat(self.starts[at] - offsets[:-1], lengths)
        text = pa.py_buffer(_LOWER[self.data[flat]].tobytes())
        valid = pa.py_buffer(np.packbits(present, bitorder="little").tobytes())
        return pa.Array.from_buffers(pa.string(), len(at), [valid, pa.py_buffer(offsets.astype(np.int32).tobytes()), text])


def _marked(bitmap: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Whether the runs' bits are set."""
    at = runs % np.uint64(8 * len(bitmap))
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _count_runs(shared: list):
    """Hashes of runs one word longer than the last bitmap's, with their counts."""

    def count(batches):
        bitmaps = [bitmap.value for bitmap in shared]
        for batch in batches:
            for part in _slices(batch):
                text = _Text(part, bitmaps)
                runs, counts = np.unique(text.runs[-1][text.alive[-1]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(counts)], names=["run", "n"])

    return count


def frequent_runs(texts: DataFrame, shared: list, least: int) -> np.ndarray:
    """A bitmap with the bits of all runs found ``least`` times, one word longer than those of the last bitmap.

    Its size follows the number of those runs, up to ``MOST_BITS``."""
    runs = stored(texts.mapInArrow(_count_runs(shared), "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
                  .where(F.col("n") >= least).select("run"), "frequent-runs")
    bits = min(MOST_BITS, max(BITMAP_BLOCK, 1 << (RUN_BITS * runs.count()).bit_length()))
    place = F.pmod("run", F.lit(bits))
    blocks = (runs.select(F.floor(place / BITMAP_BLOCK).alias("block"), (place % BITMAP_BLOCK).alias("bit"))
              .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits")))
    bitmap = np.zeros((bits // BITMAP_BLOCK, BITMAP_BLOCK // 8), np.uint8)
    for row in blocks.toLocalIterator():
        bitmap[row.block] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def _count_windows(shared: list):
    """Windows of up to ``LONGEST`` words with their counts."""

    def count(batches):
        bitmaps = [bitmap.value for bitmap in shared]
        for batch in batches:
            for part in _slices(batch):
                text = _Text(part, bitmaps)
                if not len(text.hashes):
                    continue
                lengths, key = np.ones(len(text.hashes), np.int64), text.hashes + text.lang.astype(np.uint64) * _NEXT
                for run, alive in zip(text.runs, text.alive):
                    lengths += alive
                    key = np.where(alive, run, key)
                _, first, counts = np.unique(scramble(key + lengths.astype(np.uint64)), return_index=True, return_counts=True)
                present = [lengths[first] > k for k in range(LONGEST)]
                columns = [text.words(np.where(p, first + k, first), p) for k, p in enumerate(present)]
                langs = pa.array(text.langs, pa.string()).take(pa.array(text.lang[first]))
                yield pa.RecordBatch.from_arrays([langs, *columns, pa.array(counts)], names=["lang", "w1", "w2", "w3", "w4", "n"])

    return count


PREFIX_COUNTS = """
SELECT lang, 4 - bit_count(grouping_id()) AS words, w1, w2, w3, w4, sum(n) AS n
FROM {windows}
GROUP BY lang, ROLLUP (w1, w2, w3, w4)
"""


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """Exact counts of all phrases found ``least`` times in a language: (lang, words, phrase, n).

    The row of no words holds the language's number of word occurrences."""
    texts = docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    shared = []
    while len(shared) < LONGEST - 2:
        shared.append(docs.sparkSession.sparkContext.broadcast(frequent_runs(texts, shared, least)))  # at most MOST_BITS bits
    windows = texts.mapInArrow(_count_windows(shared), WINDOWS).groupBy("lang", "w1", "w2", "w3", "w4").agg(F.sum("n").alias("n"))
    counts = docs.sparkSession.sql(PREFIX_COUNTS, windows=windows)
    last = F.element_at(F.array(F.lit(""), "w1", "w2", "w3", "w4"), F.col("words") + 1)  # null: the padded end of shorter windows
    return (counts.where(last.isNotNull() & ((F.col("words") == 0) | (F.col("n") >= least)))
            .select("lang", "words", F.concat_ws(" ", "w1", "w2", "w3", "w4").alias("phrase"), "n"))


def _part(first: str, count: str) -> F.Column:
    """Words ``first`` to ``first + count - 1`` of a phrase."""
    return F.expr(f"array_join(slice(split(phrase, ' '), {first}, {count}), ' ')")


def _inside_longer(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, longer): the count of the most frequent longer phrase around each phrase."""
    runs = F.explode(F.expr(
        "flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), i -> struct(i AS first, k AS count))))"))
    return (phrases.where("words > 2").select("lang", "phrase", "n", runs.alias("run"))
            .select("lang", _part("run.first", "run.count").alias("phrase"), "n")
            .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, inside: int = 80) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase has two to four words of one piece of text and occurs ``a`` times,
    ``least`` or more. Cut in two, its parts occur ``l`` and ``r`` times; the
    score is 2,000,000 a / (l + r), rounded down, at the cut where that is
    lowest, so that it is high only for words rarely found apart. ``n`` is the
    language's number of words. A phrase is left out when a longer one around
    it has at least ``inside`` percent of its occurrences.

    A null text has no words and a null language is ``und``. Repeated rows
    count each time, columns other than lang and text are ignored, and a table
    without words gives no rows.
    """
    phrases = stored(phrase_counts(docs, least), "phrase-counts")
    exact = "decimal(20,0)"
    longer = _inside_longer(phrases)
    candidates = (phrases.where("words > 1").join(longer, ["lang", "phrase"], "left")
                  .where(F.col("longer").isNull() | (F.col("longer").cast(exact) * 100 < F.col("n").cast(exact) * inside)))
    cuts = candidates.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    cuts = cuts.select("*", _part("1", "cut").alias("left"), _part("cut + 1", "words - cut").alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr(f"({SCALE} * CAST(a AS {exact})) DIV (CAST(l AS {exact}) + CAST(r AS {exact}))")
    best = (cuts.select("lang", "phrase", "a", F.struct(score.alias("score"), "cut", "l", "r").alias("cut"))
            .groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut")).select("lang", "phrase", "a", "cut.*").drop("cut"))
    totals = phrases.where("words = 0").select("lang", F.col("n").alias("total"))  # a row a language
    order = "score DESC, a DESC, phrase"
    ranked = best.withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY lang ORDER BY {order})")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
