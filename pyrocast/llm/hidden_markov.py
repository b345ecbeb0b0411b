"""A hidden Markov language model over words.

Latent states stand for kinds of text, such as languages. Every word that was
seen a few times has emissions of its own; the others share theirs, within
which a word's own share counts. The emission table grows with the corpus, so
it stays distributed: texts are kept in chunks, and each chunk is joined with
the emissions of its own words. Tasks run Baum-Welch on chunks, and the
expected counts are summed by word. A text's probability is exact: a scaled
forward recursion over the whole sequence.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyrocast.sources.stored import stored
from pyrocast.llm.words import hash_words

STATES = 8
ROUNDS = 4
# Words seen so often have emissions of their own.
OWN_COUNT = 5
# Tokens of the texts that are kept together, about.
CHUNK = 1 << 19
_END = np.uint64(1)  # the token behind every text
# Steps times texts that training looks at together; a longer text is looked at alone.
_CELLS = 1 << 18


class Model(NamedTuple):
    start: np.ndarray  # states
    move: np.ndarray  # states x states
    emit: np.ndarray  # symbols x states


def token_hashes(texts) -> tuple[np.ndarray, np.ndarray]:
    """All tokens, each text's followed by its end, and each text's bounds."""
    words = hash_words(texts)
    return np.insert(words.hashes, words.bounds[1:], _END), words.bounds + np.arange(len(words.bounds))


def first_model(unigrams: np.ndarray, states: int = STATES) -> Model:
    """States that differ a little at random and rarely change."""
    noise = np.random.Generator(np.random.PCG64(5)).uniform(0.3, 1.7, (len(unigrams), states))
    emit = unigrams[:, None] * noise
    move = np.full((states, states), 0.05 / max(states - 1, 1))
    np.fill_diagonal(move, 0.95 if states > 1 else 1.0)
    return Model(np.full(states, 1 / states), move, emit / emit.sum(0))


def forward(model: Model, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Log10 probability of each sequence of symbols, all sequences side by side."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    firsts, lengths = bounds[:-1][order], lengths[order]
    total, state = np.zeros(len(order)), np.tile(model.start, (len(order), 1))
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    for t, n in enumerate(active):
        if t:
            state = state[:n] @ model.move
        state = state[:n] * model.emit[symbols[firsts[:n] + t]]
        scale = state.sum(1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
    result = np.empty(len(order))
    result[order] = total
    return result


def expected_counts(model: Model, symbols: np.ndarray, bounds: np.ndarray) -> Model:
    """Baum-Welch: expected starts, moves and emissions of whole sequences, which are not empty."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    start, move, emit = (np.zeros_like(part) for part in model)
    at = 0
    while at < len(order):
        steps = int(lengths[order[at]])
        lanes = order[at:at + max(_CELLS // steps, 1)]
        at += len(lanes)
        first, size = bounds[lanes], lengths[lanes]
        place = np.minimum(first[:, None] + np.arange(steps), len(symbols) - 1).T
        inside = np.arange(steps)[:, None] < size
        seen = np.where(inside[..., None], model.emit[symbols[place]], 1.0)
        ahead, scale = np.empty_like(seen), np.empty(seen.shape[:2])
        for t in range(steps):
            ahead[t] = (ahead[t - 1] @ model.move if t else model.start) * seen[t]
            scale[t] = ahead[t].sum(1)
            ahead[t] /= scale[t][:, None]
        back = np.ones_like(seen[0])
        for t in range(steps - 1, -1, -1):
            weight = ahead[t] * back * inside[t][:, None]
            np.add.at(emit, symbols[place[t]], weight)
            if t:
                later = seen[t] * back / scale[t][:, None]
                move += model.move * ((ahead[t - 1] * inside[t][:, None]).T @ later)
                back = later @ model.move.T
        start += weight.sum(0)
    return Model(start, move, emit)


def _encode(batches):
    """Texts as places in their chunk's word list, which the chunk's first row holds with each word's uses in training."""
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        hashes, bounds = token_hashes(batch.column(2))
        held_out = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        cuts = np.append(np.flatnonzero(np.diff(bounds[:-1] // CHUNK, prepend=-1)), len(batch))
        for a, b in zip(cuts, cuts[1:]):
            words, places = np.unique(hashes[bounds[a]:bounds[b]], return_inverse=True)
            learned = np.repeat(~held_out[a:b], np.diff(bounds[a:b + 1]))
            uses = np.bincount(places[learned], minlength=len(words))
            ends = bounds[a:b + 1] - bounds[a]
            rest = [None] * (b - a - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[a:b], batch.column(1)[a:b], pa.array(np.full(b - a, chunk)),
                 pa.array([places[x:y].astype("<u4").tobytes() for x, y in zip(ends, ends[1:])], pa.binary()),
                 pa.array([words.view(np.int64), *rest], pa.list_(pa.int64())), pa.array([uses, *rest], pa.list_(pa.int64()))],
                names=["doc_id", "held_out", "chunk", "symbols", "words", "uses"])
            chunk += 1


def _sequences(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    parts = [np.frombuffer(x.as_buffer(), "<u4") for x in texts["symbols"]]
    return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])))


def _emissions(words: pa.Table, shared: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's emissions by state and which words have their own."""
    own = words["e0"].is_valid().to_numpy().astype(bool)
    emit = np.stack([words[f"e{s}"].to_numpy() for s in range(len(shared))], axis=1)
    return np.where(own[:, None], emit, shared) / totals, own


def score_documents(docs: DataFrame, states: int = STATES, rounds: int = ROUNDS) -> DataFrame:
    """Scores every text by a model learned from four fifths of them.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score (log10
    by smoothed word frequencies) and score (log10 by the hidden Markov model).
    Held out are documents whose crc32(doc_id) leaves 1 when divided by 5; rows
    without id are learned from. A null or empty text is its end token alone.
    With nothing to learn from, all words are unknown.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    coded = stored(docs.select("doc_id", held_out.alias("held_out"), "text").mapInArrow(
        _encode, f"doc_id {id_type}, held_out boolean, chunk long, symbols binary, words array<long>, uses array<long>"), "coded-texts")
    lists = coded.where("words is not null")
    words = lists.select(F.col("chunk").alias("part"), F.posexplode("words").alias("at", "token"))
    counts = stored(lists.select(F.explode(F.arrays_zip("words", "uses")).alias("w")).groupBy(F.col("w.words").alias("token"))
                    .agg(F.sum("w.uses").alias("n")).where("n > 0"), "token-counts")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    tokens, all_mass = size["tokens"], size["tokens"] + 0.5 * (size["words"] + 1)
    columns = [f"e{s}" for s in range(states)]
    share = (F.col("n") + 0.5) / F.lit(float(all_mass))

    def sums(table: DataFrame) -> np.ndarray:
        return np.array(table.agg(*[F.coalesce(F.sum(c), F.lit(0.0)) for c in columns]).first(), float)

    own = counts.where(F.col("n") >= OWN_COUNT)
    others = max(1 - (own.agg(F.sum(share)).first()[0] or 0), 0.5 / all_mass)  # all other words, the unknown one included
    start, move, _ = first_model(np.ones(1), states)
    noise = [F.pmod(F.xxhash64("token", F.lit(s)), F.lit(1 << 20)) / (1 << 20) * 1.4 + 0.3 for s in range(states)]
    emit = stored(own.select("token", "n", *[(share * x).alias(c) for x, c in zip(noise, columns)]), "emissions")
    shared = np.full(states, others)
    totals = sums(emit) + shared
    schema = "kind int, token long, n long, " + ", ".join(f"{c} double" for c in columns)

    for _ in range(rounds):
        def count(texts, table):
            if not texts.num_rows:
                return pa.table({"kind": pa.array([], pa.int32()), "token": pa.array([], pa.int64()), "n": pa.array([], pa.int64()),
                                 **{c: pa.array([], pa.float64()) for c in columns}})
            table = table.sort_by("at")
            chances, known = _emissions(table, shared, totals)
            found = expected_counts(Model(start, move, chances), *_sequences(texts))
            sets = np.concatenate([found.emit[known], found.emit[~known].sum(0)[None], found.start[None], found.move])
            kinds = np.repeat([0, 1, 2, 3], [known.sum(), 1, 1, states])
            tail = np.concatenate(([0, 0], np.arange(states)))
            return pa.table({
                "kind": pa.array(kinds, pa.int32()), "token": pa.array(np.append(table["token"].to_numpy()[known], tail).astype(np.int64)),
                "n": pa.array(np.append(table["n"].to_numpy()[known], tail * 0).astype(np.int64)),
                **{c: pa.array(sets[:, s]) for s, c in enumerate(columns)}})

        found = stored(coded.where("not held_out").select("chunk", "symbols").groupBy("chunk")
                       .cogroup(words.join(emit, "token", "left").groupBy("part")).applyInArrow(count, schema)
                       .groupBy("kind", "token").agg(F.max("n").alias("n"), *[F.sum(c).alias(c) for c in columns]), "expected-counts")
        few = {(r["kind"], r["token"]): np.array([r[c] for c in columns]) for r in found.where("kind > 0").collect()}
        if not few:
            break
        # Every state keeps a small part of the overall word frequencies.
        emit = found.where("kind = 0").select("token", "n", *[(F.col(c) + 1000 * share).alias(c) for c in columns])
        shared = few[1, 0] + 1000 * others
        totals = sums(emit) + shared
        start = (few[2, 0] + 1) / (few[2, 0] + 1).sum()
        move = np.stack([few[3, s] for s in range(states)]) + 1
        move /= move.sum(1, keepdims=True)

    def score(texts, table):
        table = table.sort_by("at")
        chances, known = _emissions(table, shared, totals)
        n = table["seen"].to_numpy()
        log_share = np.log10((n + 0.5) / all_mass)
        chances[~known] *= (10 ** log_share[~known] / others)[:, None]
        symbols, bounds = _sequences(texts)
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": pa.array(np.diff(bounds)),
            "n_known": pa.array(np.add.reduceat((n > 0)[symbols].astype(np.int64), bounds[:-1])),
            "train_tokens": pa.array(np.full(len(bounds) - 1, tokens, np.int64)),
            "base_score": pa.array(np.add.reduceat(log_share[symbols], bounds[:-1])),
            "score": pa.array(forward(Model(start, move, chances), symbols, bounds))})

    seen = counts.select("token", F.col("n").alias("seen"))
    table = words.join(emit.drop("n"), "token", "left").join(seen, "token", "left").withColumn("seen", F.coalesce("seen", F.lit(0)))
    return (coded.select("chunk", "doc_id", "held_out", "symbols").groupBy("chunk").cogroup(table.groupBy("part"))
            .applyInArrow(score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                 "base_score double, score double"))
