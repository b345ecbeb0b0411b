"""Token store, collocations and spelling variants against brute force.

All texts here are made up for the tests."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from pyrocast.llm import collocations, letter_tree, perfect_hash, spelling_variants, token_store
from pyrocast.llm.vocabulary import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, n long, phrase string, word string, copy long, shard string"
ODD = [None, "", " \n\t", "one", "It's 2024! don't<|endoftext|>x\x1cy", "a" * 3000, "É ÉÉÉÉ× ÷abcde ééé"]


def _texts():
    rng = random.Random(8)
    words = ["".join(rng.choices("abeéß", k=rng.randint(1, 7))) for _ in range(60)]
    signs = [" ", " ", " ", "  ", "\t", ". ", "\n", ", "]
    texts = ["".join(w + rng.choice(signs) for w in rng.choices(words, k=rng.randint(50, 200))) for _ in range(40)]
    passage = " ".join(words[:9])
    return [*texts, *(f"{t} {passage} {passage.upper()}" for t in texts[:30]), *ODD, texts[0], texts[0]]


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    rows = [(i, text, ["en", "de", None][i % 3]) for i, text in enumerate(texts)]
    return [*rows, (3, "again", "en"), (3, texts[3], "en"), (None, "no id", "en"), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*row, 1, "clash", "clash", 7, "clash") for row in rows], SCHEMA).repartition(5).cache()


def test_perfect_hash_numbers_every_key_once():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 1000, 30_000):
        keys = rng.integers(0, 2**64, n, dtype=np.uint64)
        table = perfect_hash.build(keys)
        assert sorted(perfect_hash.find(table, keys).tolist()) == list(range(n))
    with pytest.raises(ValueError):
        perfect_hash.build(np.zeros(2, np.uint64))


def test_token_store_round_trip(spark, docs, rows, workdir, monkeypatch):
    monkeypatch.setattr(token_store, "BUCKET_KEYS", 5)
    path = tokenizer_file("byte_bpe_50k.json")
    encode = Tokenizer.from_file(path).encode
    token_store.write_store(docs, path, workdir + "/store")
    keys = token_store.stored_keys(spark, workdir + "/store")
    unknown = spark.createDataFrame([(999, 0), (3, 3), (None, 2)], "doc_id long, copy long")
    places = token_store.find_documents(keys.unionByName(unknown), workdir + "/store")
    found = sorted(token_store.read_documents(places, workdir + "/store").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    expected, before, copies = Counter(), 0, Counter()
    for doc_id, text, _ in rows:
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected[doc_id, len(ids), zlib.crc32(ids.tobytes())] += 1
    for r in found:
        assert (r.start, r.copy) == (before, copies[r.doc_id])
        before, copies[r.doc_id] = before + r.n_tokens, copies[r.doc_id] + 1
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == expected

    store = token_store.TokenStore(workdir + "/store")
    assert store[7].tolist() == [*encode(rows[7][1], add_special_tokens=False).ids, 2]
    assert {len(store.read(3, copy)) for copy in range(3)} == {r.n_tokens for r in found if r.doc_id == 3}
    with pytest.raises(KeyError):
        store[999]


def _brute_collocations(rows, least, top):
    counts = {}
    for _, text, lang in rows:
        count = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            count.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        total = sum(n for phrase, n in count.items() if len(phrase) == 1)
        found = []
        for phrase, a in count.items():
            if len(phrase) < 2 or a < least:
                continue
            around = [n for longer, n in count.items() if len(longer) > len(phrase)
                      and any(longer[i:i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))]
            if any(100 * n >= 80 * a for n in around):
                continue
            score, _, l, r = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]])
                                 for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total, -score))
    return sorted(out)


@pytest.mark.parametrize("least, top, size", [(5, 2000, 1 << 23), (3, 7, 999)])
def test_collocations_equal_brute_force(docs, rows, monkeypatch, least, top, size):
    monkeypatch.setattr(collocations, "SLICE", size)
    expected = _brute_collocations(rows, least, top)
    assert len(expected) > 10 and max(len(row[2].split(" ")) for row in expected) == 4
    assert sorted(map(tuple, collocations.collocations(docs, least, top).collect())) == expected


def test_collocation_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    many = 3 * 10**17
    table = [("en", 0, "", 10**18), ("en", 1, "a", many), ("en", 1, "b", many + 1), ("en", 2, "a b", many - 1)]
    counts = spark.createDataFrame(table, "lang string, words int, phrase string, n long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda docs, least: counts)
    row = collocations.collocations(counts).first()
    assert row.score == 2_000_000 * (many - 1) // (2 * many + 1)


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("cell_words", [8192, 4])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling_variants, "CELL_WORDS", cell_words)
    monkeypatch.setattr(spelling_variants, "SAMPLED_IN_CELL", 2)
    monkeypatch.setattr(letter_tree, "LEAF", 5)
    rng = random.Random(2)
    words = ["".join(rng.choices("abcÀé×", k=rng.randint(4, 7))) for _ in range(120)]
    words += [w[:i] + rng.choice("abcé") + w[i + rng.randint(0, 1):] for w in words for i in [rng.randrange(len(w))]]
    texts = [(i, " ".join(rng.choices(words, [k % 9 + 1 for k in range(len(words))], k=150))) for i in range(60)]
    texts += [(100 + i, text) for i, text in enumerate(ODD)] + [(1, "abcabc ABCABC")]
    counts = Counter()
    for doc_id, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            counts[run if h % 97 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    expected, forms = {}, {}
    for w, n in counts.items():
        near = sorted((-counts[v], v) for v in counts if _near(w, v))
        form = near[0] if near and -near[0][0] >= 2 * n else (None, None)
        forms[w] = form[1]
        expected[w] = (form[1], n, len(near), form[0] and -form[0])
    frame = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, word string")
    found = {r.word: r for r in spelling_variants.spelling_variants(frame).collect()}
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in found.items()} == expected
    assert sum(f is not None for f in forms.values()) > 20
    for w, r in found.items():
        while forms[w]:
            w = forms[w]
        assert r.root == w


def test_empty_tables_give_no_rows(spark, workdir):
    none = spark.createDataFrame([], SCHEMA)
    token_store.write_store(none, tokenizer_file("byte_bpe_50k.json"), workdir + "/none")
    places = token_store.find_documents(token_store.stored_keys(spark, workdir + "/none"), workdir + "/none")
    for result in (token_store.read_documents(places, workdir + "/none"), collocations.collocations(none),
                   spelling_variants.spelling_variants(none)):
        assert result.count() == 0
