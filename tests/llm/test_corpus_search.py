"""Exact copies, collocations and lexical search against brute force, on small invented rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cohortlens.llm import exact_copies as copies
from cohortlens.llm import phrases
from cohortlens.llm.exact_copies import CountingQuotientFilter, exact_copies
from cohortlens.llm.lexical_search import search
from cohortlens.llm.phrases import collocations

ODD = [None, "", " \n\t ", "x" * 50_000, "é🎉 漢字"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("width", [1, 7, 20, 64])
def test_quotient_filters_keep_and_merge_all_items(width):
    rng = np.random.default_rng(width)
    parts = [rng.integers(0, min(1 << width, 1 << 62), n, np.uint64) for n in (1, 3, 500, 40)]
    filters = [CountingQuotientFilter.of(*np.unique(p, return_counts=True), width) for p in parts]
    for part, kept in zip(parts, filters):
        assert dict(zip(*(x.tolist() for x in kept.items(width)))) == Counter(part.tolist())
    values, counts = CountingQuotientFilter.merged(filters, width)
    assert (np.diff(values.astype(float)) > 0).all() and dict(zip(values.tolist(), counts.tolist())) == Counter(np.concatenate(parts).tolist())


def expected_copies(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i))
    for key, members in groups.items():
        for _, _, i in members:
            yield i, min(members)[2], len(members), hashlib.sha256(key.encode()).hexdigest()


@pytest.mark.parametrize("collide", [False, True])
def test_exact_copies_equal_brute_force(spark, monkeypatch, collide):
    rng = random.Random(4)
    texts = ["".join(rng.choice(["a", "b", " ", "\n", "é", "\x1c"]) for _ in range(rng.randint(0, 6))) for _ in range(400)] + ODD * 2
    rows = list(enumerate(texts)) + [(None, "a b"), (None, "only one")]
    if collide:  # all texts of one length share a fingerprint, which only their bytes can tell apart
        def colliding(table, total):
            return table.groupBy("fingerprint").count().where("count > 1").withColumnRenamed("count", "n")
        monkeypatch.setattr(copies, "repeated_fingerprints", colliding)
        monkeypatch.setattr(copies, "BROADCAST", 3)
    documents = spark.createDataFrame([(i, t, "own", 1) for i, t in rows], "doc_id long, text string, fingerprint string, row int").repartition(5)
    found = exact_copies(documents).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == Counter(expected_copies(rows))
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter({r.text_sha256 for r in found})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_exact_copies_of_repeated_rows_and_of_no_rows(spark):
    documents = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a ")], "doc_id long, text string")
    assert Counter((r.doc_id, r.keep_id, r.kept) for r in exact_copies(documents).collect()) == Counter([(1, 2, False), (1, 2, False), (2, 2, True)])
    assert sum(r.kept for r in exact_copies(documents.where("doc_id = 1")).collect()) == 1
    assert exact_copies(documents.limit(0)).isEmpty()


def expected_collocations(rows, minimum, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts.setdefault(lang, Counter()).update(zip(*[words[i:] for i in range(k)]))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= minimum}
        listed = []
        for p, a in candidates.items():
            longer = [q for q in candidates if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if not any(100 * candidates[q] >= 80 * a for q in longer):
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                listed.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(listed)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, totals[lang], -score


@pytest.mark.parametrize("shard_words", [1, 1_000_000])
def test_collocations_equal_brute_force(spark, monkeypatch, shard_words):
    monkeypatch.setattr(phrases, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(phrases, "BITS", 12)
    rng = random.Random(8)
    pieces = ["new york ", "New York city ", "a ", "b ", "c\t", "é ", "of the ", "day. ", "x,y ", "\n", "\x1c ", "漢 字 "]
    rows = [("".join(rng.choice(pieces) for _ in range(rng.randint(0, 60))), rng.choice(["aa", "bb", None])) for _ in range(150)]
    rows += rows[:3] + [(t, "aa") for t in ODD]
    documents = spark.createDataFrame([(t, lang, 1, "own") for t, lang in rows], "text string, lang string, n int, word string").repartition(6)
    for minimum, top in ((5, 2000), (9, 12)):
        found = collocations(documents, minimum=minimum, top=top).collect()
        assert sorted(map(tuple, found)) == sorted(expected_collocations(rows, minimum, top))
    assert collocations(documents.limit(0)).isEmpty()


def expected_hits(rows, items, top):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    documents = [(i, Counter(terms(t)), len(terms(t))) for i, t in rows]
    n_documents, n_terms = sum(n > 0 for _, _, n in documents), sum(n for _, _, n in documents)
    for item, text in items:
        scores = []
        for i, tf, n in documents:
            m, score = 25 + (75 * n * n_documents) // n_terms, 0
            for term in terms(text):
                if tf[term]:
                    weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * sum(t in d for _, d, _ in documents for t in [term]) + 1)))
                    score += weight * (1_000_000_000 * tf[term] // (1000 * tf[term] + 8 * m))
            if score > 0:
                scores.append((-score, i))
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1))


@pytest.mark.parametrize("block_terms", [1, 100_000])
def test_search_equals_brute_force(spark, block_terms):
    rng = random.Random(9)
    words = [f"w{k}" for k in range(60)] + ["É", "A-b", "7"]
    make = lambda most: " ".join(words[min(int(rng.expovariate(0.1)), 62)] for _ in range(rng.randint(0, most)))
    rows = list(enumerate([make(40) for _ in range(200)] + ODD))
    rows += [(1000 + i, t) for i, t in rows[:20]]
    items = [(i, make(size)) for i, size in enumerate([3, 10, 30, 200, 400])] + [(7, None), (8, ""), (9, "nowhere"), (10, "w0")]
    documents = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, score int").repartition(4)
    benchmark = spark.createDataFrame(items + items[:2], "item_id int, text string")
    found = search(documents, benchmark, block_terms=block_terms, block_documents=16).collect()
    assert sorted(map(tuple, found)) == sorted(expected_hits(rows, items, 10))
    assert search(documents.limit(0), benchmark).isEmpty() and search(documents, benchmark.limit(0)).isEmpty()
