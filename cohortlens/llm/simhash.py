"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints of eight bytes that differ in at most three bits share the
bytes of at least five positions. The index therefore lists every distinct
fingerprint under its bytes at each choice of five positions: whatever meets in
a list has reached that count of shared positional bytes, and only its bits
remain to be compared. A list of single bytes would hold one in 256 of all
fingerprints; one of five bytes holds at most 2**24, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .components import connected_components

POSITIONS, SEED = 8, 42
#: Pairs are compared directly in lists up to this size; longer ones look up every fingerprint in reach.
DIRECT = 2048
HASHES_AT_ONCE = 1 << 16


def _fingerprint(text: str | None, shingle_words: int) -> int:
    words = (text or "").encode().lower().split()  # bytes: lower-cases A-Z and splits at ASCII white space only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[k:] for k in range(shingle_words)])) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at:at + HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """64-bit fingerprint of a text as a bigint.

    A-Z are lower-cased, words are split at ASCII white space, and a bit is set
    if it is set in over half of the XXH64 hashes of the shingles, repeats
    included. Fewer words than a shingle has make one shingle; null and texts
    without a word have fingerprint 0.
    """
    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints(text)


@cache
def _flips(bits: tuple[int, ...], most: int) -> np.ndarray:
    """Every pattern of up to `most` of these bits."""
    return np.array([sum(1 << b for b in chosen) for k in range(1, most + 1) for chosen in combinations(bits, k)], np.uint64)


def _links(members: np.ndarray, free_bits: tuple[int, ...], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sorted distinct fingerprints within `most` bits that connect whatever is connected among them.

    Each fingerprint is linked to the smallest one in reach and from that on
    only where the two are not linked through it, so that a dense list gives
    about as many links as members.
    """
    a, b = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    root = np.arange(len(members))

    def join(i: np.ndarray, j: np.ndarray) -> None:
        """Keep the links between parts that are still apart, and merge these parts."""
        while len(i):
            low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
            apart = low != high
            i, j, low, high = i[apart], j[apart], low[apart], high[apart]
            if not len(i):
                break
            high, first = np.unique(high, return_index=True)  # each part moves to one other at a time
            a.append(members[i[first]])
            b.append(members[j[first]])
            root[high] = low[first]
            while (root[root] != root).any():
                root[:] = root[root]

    if len(members) <= DIRECT:
        for i in range(len(members) - 1):
            near = np.flatnonzero(np.bitwise_count(members[i + 1:] ^ members[i]) <= most) + i + 1
            join(np.full(len(near), i), near)
    else:
        for flip in _flips(free_bits, most):
            other = members ^ flip
            at = np.minimum(np.searchsorted(members, other), len(members) - 1)
            found = np.flatnonzero((members[at] == other) & (at > np.arange(len(members))))
            join(found, at[found])
    return np.concatenate(a), np.concatenate(b)


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints of a bigint column `fingerprint`.

    Two fingerprints are connected by these links exactly if they are connected
    by pairs that differ in at most `max_bits` bits (at most 7); a dense group gives a
    number of links in proportion to its members, not all its pairs.
    """
    shared = POSITIONS - max_bits
    if not 0 < shared <= POSITIONS:
        raise ValueError(f"max_bits must be from 0 to {POSITIONS - 1}")
    choices = list(combinations(range(POSITIONS), shared))
    masks = [sum(0xFF << 8 * p for p in chosen) for chosen in choices]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    free = [tuple(b for b in range(64) if not m >> b & 1) for m in masks]
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # fixed: each row becomes many below
    lists = (fingerprints.select("fingerprint").distinct().repartition(tasks)
             .select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed]))
                     .alias("choice", "bytes"))
             .groupBy("choice", "bytes").agg(F.collect_list("fingerprint").alias("members"))
             .where(F.size("members") > 1))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_links(np.sort(members.values.to_numpy().view(np.uint64)), free[choice.as_py()], max_bits)
                     for choice, members in zip(batch.column("choice"), batch.column("members"))]
            a, b = ([np.empty(0, np.uint64), *side] for side in (zip(*found) if found else ((), ())))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

    return lists.mapInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(id, fingerprint bigint, component_id) for every row.

    component_id is the smallest id that can be reached over fingerprints that
    differ in at most `max_bits` bits. Rows without a word share fingerprint 0.
    Repeated rows each get theirs; a null id is never the smallest unless all
    ids of its component are null, which leaves component_id null.
    """
    checkpoint_root(documents.sparkSession)
    prints = documents.select(F.col(id_column).alias("id"), simhash(F.col(text), shingle_words).alias("fingerprint")).checkpoint()
    parts = connected_components(fingerprint_links(prints, max_bits))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    placed = (distinct.join(parts, distinct.fingerprint == parts.node, "left")
              .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))
    smallest = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    return (prints.join(placed.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint")
            .select(F.col("id").alias(id_column), "fingerprint", "component_id"))
