"""Ranked lexical search: the best documents for each item of a query table.

A first scan counts the query terms over all documents. A second one takes the
documents in small blocks, in which bitmaps of the terms give each document a
mask of the item's terms that it has. Documents with the same mask share one
bound on their score, so masks are evaluated from the highest bound down, until
no mask can reach the documents that the task has found so far. What remains of
each task is ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .tables import portions

#: A-Z lower-cased, ASCII characters that are neither letters nor digits as blanks.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Query terms that are searched for at a time, and documents of a block.
BLOCK_TERMS, BLOCK_DOCUMENTS = 500_000, 4096


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


def _item_blocks(items: DataFrame, item_id: str, text: str, block_terms: int) -> Iterator[list[tuple[object, Counter]]]:
    """Items with their terms, at most `block_terms` at a time, or one item if it has more."""
    rows = items.groupBy(F.col(item_id).alias("item")).agg(F.array_join(F.sort_array(F.collect_set(text)), " ").alias("text"))
    block, size = [], 0
    for row in rows.toLocalIterator():
        terms = terms_of(row.text)
        if block and size + len(terms) > block_terms:
            yield block
            block, size = [], 0
        block.append((row.item, Counter(terms)))
        size += len(terms)
    if block:
        yield block


class Postings:
    """For every query term, the documents of a small block that have it and how often, ordered by term."""

    def __init__(self, texts: pa.Array, vocabulary: dict[bytes, int]):
        self.sizes, found, places = np.zeros(len(texts), np.int64), [], []
        for at, text in enumerate(texts):
            words = terms_of(text.as_py())
            self.sizes[at] = len(words)
            found.append(np.array([t for t in map(vocabulary.get, words) if t is not None], np.int64))
            places.append(np.full(len(found[-1]), at))
        pairs, self.times = np.unique(np.concatenate(found) * len(texts) + np.concatenate(places), return_counts=True)
        self.terms, self.places = np.divmod(pairs, len(texts))


def _blocks(batches: Iterator[pa.RecordBatch], text: int, size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), size):
            yield from portions(batch.slice(start, size), text)


class Block:
    """One block of documents, ready to be searched."""

    def __init__(self, postings: Postings, n_documents: int, n_terms: int):
        self.places, times, self.n = postings.places, postings.times, len(postings.sizes)
        spread = np.array([25 + 75 * size * n_documents // n_terms for size in postings.sizes.tolist()], np.int64)
        self.parts = 1_000_000_000 * times // (1000 * times + 8 * spread[self.places])
        self.terms, first = np.unique(postings.terms, return_index=True)
        self.ends = np.append(first, len(postings.terms))
        self.most = np.maximum.reduceat(self.parts, first) if len(first) else first

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of documents, with all of the `top` best and of those that tie with them, if above or at `least`."""
        at = np.searchsorted(self.terms, terms)
        here = at < len(self.terms)
        here[here] = self.terms[at[here]] == terms[here]
        at, weights = at[here], weights[here]
        if not len(at):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        has = np.zeros((len(at), self.n), bool)
        for k, term in enumerate(at):
            has[k, self.places[self.ends[term]:self.ends[term + 1]]] = True
        masks = np.packbits(has, axis=0)
        mask_of = np.zeros(self.n, np.int64)
        for start in range(0, len(masks), 4):  # 32 terms at a time
            word = np.zeros((self.n, 4), np.uint8)
            word[:, :len(masks[start:start + 4])] = masks[start:start + 4].T
            mask_of = np.unique(mask_of << 32 | word.view(np.uint32)[:, 0], return_inverse=True)[1]
        example = np.zeros(mask_of.max() + 1, np.int64)
        example[mask_of] = np.arange(self.n)
        bounds = (weights * self.most[at]) @ has[:, example]
        order = np.argsort(-bounds, kind="stable")
        grouped = np.argsort(mask_of, kind="stable")
        edges = np.append(0, np.cumsum(np.bincount(mask_of)))

        found, scores, done, step = [], [], 0, top
        while done < len(order) and bounds[order[done]] >= max(least, 1):
            some = order[done:done + step]
            some = some[bounds[some] >= max(least, 1)]
            members = np.concatenate([grouped[edges[m]:edges[m + 1]] for m in some])
            found.append(members)
            scores.append(self._scores(np.sort(members), at, weights)[np.argsort(np.argsort(members))])
            best = np.concatenate(scores)
            if len(best) >= top:
                least = max(least, int(np.partition(best, -top)[-top]))
            done, step = done + step, 2 * step
        return (np.concatenate(found), np.concatenate(scores)) if found else (np.empty(0, np.int64), np.empty(0, np.int64))

    def _scores(self, members: np.ndarray, at: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scores of documents, given by their sorted places."""
        scores = np.zeros(len(members), np.int64)
        for term, weight in zip(at, weights):
            start, end = self.ends[term], self.ends[term + 1]
            place = start + np.searchsorted(self.places[start:end], members)
            has = place < end
            has[has] = self.places[place[has]] == members[has]
            scores[has] += weight * self.parts[place[has]]
        return scores


def search(documents: DataFrame, items: DataFrame, item_id: str = "item_id", item_text: str = "text", id_column: str = "doc_id", text: str = "text",
           top: int = 10, block_terms: int = BLOCK_TERMS, block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """(item_id, rank, id, score): the `top` documents of each item.

    Terms are runs of letters, digits and characters outside ASCII, with A-Z
    lower-cased. With N the documents that have a term, L all their terms and
    df the documents with a term t, its weight is
    floor(1000 ln((2N + 2) / (2 df + 1))). A document of n terms that has it tf
    times scores weight * floor(10**9 tf / (1000 tf + 8 m)) for it, with
    m = 25 + floor(75 n N / L); repeated terms of the item count repeatedly.
    Only scores above 0 are listed, equal ones by ascending id, a null id last.
    Rows that repeat an item_id are one item with the terms of their different
    texts. Items and documents without terms are not in the result.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    found, listed = None, 0
    for block in _item_blocks(items, item_id, item_text, block_terms):
        numbered = spark.createDataFrame([(listed + k, item) for k, (item, _) in enumerate(block)],
                                         StructType([StructField("number", LongType()), StructField("item", items.schema[item_id].dataType)]))
        best = _best_of_tasks(rows, [terms for _, terms in block], listed, top, block_documents).join(F.broadcast(numbered), "number")
        found = best if found is None else found.unionByName(best)
        listed += len(block)
    if found is None:
        return items.join(rows, F.lit(False)).select(item_id, F.lit(1).alias("rank"), F.col("id").alias(id_column), F.lit(0).cast("bigint").alias("score"))
    place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return found.withColumn("rank", place).where(F.col("rank") <= top).select(F.col("item").alias(item_id), "rank", F.col("id").alias(id_column), "score")


def _term_counts(documents: DataFrame, vocabulary: Broadcast) -> tuple[int, int, dict[int, int]]:
    """Documents with a term, all terms, and for each query term the documents that have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary.value) + 2, np.int64)
        for batch in _blocks(batches, 0, BLOCK_DOCUMENTS):
            postings = Postings(batch.column(0), vocabulary.value)
            total[:-2] += np.bincount(postings.terms, minlength=len(total) - 2)
            total[-2:] += ((postings.sizes > 0).sum(), postings.sizes.sum())
        terms = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(total[terms])], ["term", "n"])

    totals = documents.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    found = {row.term: row.n for row in totals.toLocalIterator()}  # a row for each query term
    return found.pop(len(vocabulary.value), 0), found.pop(len(vocabulary.value) + 1, 0), found


def _best_of_tasks(documents: DataFrame, items: list[Counter], first: int, top: int, block_documents: int) -> DataFrame:
    """(number, id, score) of the best documents that each task finds for each item; numbers begin at `first`."""
    context = documents.sparkSession.sparkContext
    vocabulary = context.broadcast({term: number for number, term in enumerate({t: None for terms in items for t in terms})})
    n_documents, n_terms, have = _term_counts(documents, vocabulary)
    queries = []
    for terms in items:
        times = dict(sorted((vocabulary.value[term], n) for term, n in terms.items()))
        weights = [n * math.floor(1000 * math.log((2 * n_documents + 2) / (2 * have.get(term, 0) + 1))) for term, n in times.items()]
        queries.append((np.array(list(times), np.int64), np.array(weights, np.int64)))
    sent = context.broadcast(queries)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in sent.value]
        kind = pa.int64()
        for batch in _blocks(batches, 1, block_documents):
            kind, postings = batch.column(0).type, Postings(batch.column(1), vocabulary.value)
            if not len(postings.terms):
                continue
            block = Block(postings, n_documents, n_terms)
            for number, (terms, weights) in enumerate(sent.value):
                held = best[number]
                places, scores = block.search(terms, weights, held[-1][0] if len(held) == top else 1, top)
                if len(places):
                    held += zip(scores.tolist(), batch.column(0).take(pa.array(places)).to_pylist())
                    held.sort(key=lambda found: (-found[0], found[1] is None, found[1]))
                    del held[top:]
                    while held and held[-1][0] < 1:
                        held.pop()
        rows = [(first + number, found, score) for number, held in enumerate(best) for score, found in held]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], kind),
                                          pa.array([r[2] for r in rows], pa.int64())], ["number", "id", "score"])

    return documents.mapInArrow(evaluate, f"number bigint, id {documents.schema['id'].dataType.simpleString()}, score bigint")
