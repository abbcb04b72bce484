"""Exact copies among documents.

Every task puts the fingerprints of its texts into counting quotient filters,
which keep them without loss in little more space than their trailing bits.
The filters of one range of fingerprints are merged by their sorted remainders,
which adds up the counters. Only texts whose fingerprint counts above one are
then compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .tables import join_groups

BLANKS = b" \t\n\v\f\r"
#: Fingerprints in one merged range, and in one filter of a task.
RANGE, AT_ONCE = 1 << 18, 1 << 20
#: So many repeated fingerprints are broadcast at most; more are met by a shuffle of the texts.
BROADCAST = 500_000
FILTER = "area bigint, size bigint, occupied binary, run_ends binary, remainders binary, repeated binary, counters binary"


@dataclass
class CountingQuotientFilter:
    """A multiset of integers below 2**width.

    An integer's leading bits are its quotient and are not stored: `occupied`
    has a bit for every quotient, and `run_ends` marks the last remainder of
    each one that occurs. Remainders are sorted. `repeated` marks those with a
    count above one, which `counters` holds.
    """

    size: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    repeated: bytes
    counters: bytes

    @staticmethod
    def _bits(size: int, width: int) -> tuple[int, int]:
        """Bits of the quotient and of the remainder: about one quotient for each integer."""
        quotient = min(width, max(1, (size - 1).bit_length()))
        return quotient, width - quotient

    @classmethod
    def of(cls, values: np.ndarray, counts: np.ndarray, width: int) -> "CountingQuotientFilter":
        """values are sorted and distinct."""
        quotient_bits, rest = cls._bits(len(values), width)
        quotients = (values >> np.uint64(rest)).astype(np.int64)
        occupied = np.zeros(1 << quotient_bits, bool)
        occupied[quotients] = True
        remainders = (values & np.uint64((1 << rest) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-rest // 8)]
        return cls(len(values), np.packbits(occupied).tobytes(), np.packbits(np.append(quotients[1:] != quotients[:-1], True)).tobytes(),
                   remainders.tobytes(), np.packbits(counts > 1).tobytes(), counts[counts > 1].astype("<i8").tobytes())

    def items(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The integers, sorted, and their counts."""
        quotient_bits, rest = self._bits(self.size, width)
        bits = lambda packed, n: np.unpackbits(np.frombuffer(packed, np.uint8), count=n).astype(bool)
        quotients = np.flatnonzero(bits(self.occupied, 1 << quotient_bits)).astype(np.uint64)
        ends = bits(self.run_ends, self.size)
        whole = np.zeros((self.size, 8), np.uint8)
        whole[:, :-(-rest // 8)] = np.frombuffer(self.remainders, np.uint8).reshape(self.size, -1)
        counts = np.ones(self.size, np.int64)
        counts[bits(self.repeated, self.size)] = np.frombuffer(self.counters, "<i8")
        return quotients[np.cumsum(ends) - ends] << np.uint64(rest) | whole.view("<u8")[:, 0], counts

    @classmethod
    def merged(cls, filters: list["CountingQuotientFilter"], width: int) -> tuple[np.ndarray, np.ndarray]:
        """The items of all filters together, which may be of different sizes."""
        values, counts = map(np.concatenate, zip(*[f.items(width) for f in filters]))
        order = np.argsort(values, kind="stable")  # merges runs that are sorted already
        values = values[order]
        first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        return values[first], np.add.reduceat(counts[order], first)


def _fingerprint(squeezed: bytes) -> int:
    return xxhash.xxh64_intdigest(squeezed)


def _squeezed(texts: pa.Array) -> Iterator[bytes]:
    return (text.as_py().translate(None, BLANKS) for text in pc.fill_null(texts, "").cast(pa.binary()))


def text_fingerprint(text: Column) -> Column:
    """A bigint that copies have in common."""
    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(np.fromiter(map(_fingerprint, _squeezed(texts)), np.uint64, len(texts)).view(np.int64))

    return prints(text)


def text_digests(text: Column) -> Column:
    """Fingerprint and SHA-256 of a text without white space, and the length it has with it."""
    @F.arrow_udf("struct<fingerprint:bigint,text_sha256:string,length:bigint>")
    def digests(texts: pa.Array) -> pa.Array:
        prints, hashes = np.empty(len(texts), np.uint64), []
        for at, squeezed in enumerate(_squeezed(texts)):
            prints[at] = _fingerprint(squeezed)
            hashes.append(hashlib.sha256(squeezed).hexdigest())
        length = pc.fill_null(pc.utf8_length(texts), 0).cast(pa.int64())
        return pa.StructArray.from_arrays([pa.array(prints.view(np.int64)), pa.array(hashes, pa.string()), length],
                                          ["fingerprint", "text_sha256", "length"])

    return digests(text)


def repeated_fingerprints(prints: DataFrame, total: int) -> DataFrame:
    """(fingerprint, n) for each value that a bigint column `fingerprint` holds more than once; total is its number of rows."""
    areas = max(total // RANGE, int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2)
    area_bits = (areas - 1).bit_length()
    width = 64 - area_bits

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch.column(0).to_numpy().view(np.uint64))
            if sum(map(len, held)) >= AT_ONCE:
                yield filters(held)
                held = []
        if sum(map(len, held)):
            yield filters(held)

    def filters(held: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        area = values >> np.uint64(width)
        first = np.flatnonzero(np.append(True, area[1:] != area[:-1]))
        rows = [{"area": int(area[a])} | vars(CountingQuotientFilter.of(values[a:b] & np.uint64((1 << width) - 1), counts[a:b], width))
                for a, b in zip(first, [*first[1:], len(values)])]
        return pa.RecordBatch.from_pylist(rows, pa.schema([(name, pa.int64() if kind == "bigint" else pa.binary())
                                                           for name, kind in map(str.split, FILTER.split(", "))]))

    def merge(rows: pa.Table) -> pa.Table:
        area = rows.column("area")[0].as_py()
        values, counts = CountingQuotientFilter.merged([CountingQuotientFilter(**row) for row in rows.drop(["area"]).to_pylist()], width)
        values, counts = values[counts > 1] | np.uint64(area << width), counts[counts > 1]
        return pa.table({"fingerprint": values.view(np.int64), "n": counts})

    return prints.select("fingerprint").mapInArrow(collect, FILTER).groupBy("area").applyInArrow(merge, "fingerprint bigint, n bigint")


def exact_copies(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row.

    Texts are copies if they are equal without ASCII white space; a null text
    counts as an empty one. Of each group the row with the longest text stays,
    among these the one with the smallest id, a null id being the largest; of
    rows that agree in both, one stays. text_sha256 is that of the text without
    white space, in hexadecimal. An empty table gives no rows.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    prints = rows.select("id", text_digests("text").alias("of")).select("id", "of.*", F.monotonically_increasing_id().alias("row")).checkpoint()
    total = prints.count()
    repeated = repeated_fingerprints(prints, total).select("fingerprint").checkpoint()
    if repeated.count() <= BROADCAST:
        repeated = F.broadcast(repeated)

    # Equal texts of a task become one row before the shuffle, so a text that many rows share is sent once by each task.
    suspects = rows.withColumn("fingerprint", text_fingerprint("text")).join(repeated, "fingerprint", "left_semi")
    squeezed = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", "")
    same = (suspects.groupBy("fingerprint", squeezed.alias("squeezed")).agg(F.count("*").alias("group_size")).where("group_size > 1")
            .select("fingerprint", F.sha2("squeezed", 256).alias("text_sha256"), "group_size"))

    keys = ["fingerprint", "text_sha256"]
    order = F.struct((-F.col("length")).alias("length"), F.col("id").isNull().alias("unnamed"), "id", "row")
    groups = prints.groupBy(*keys).agg(F.min(order).alias("stays")).join(same, keys).checkpoint()
    placed = join_groups(prints, groups, keys, F.col("group_size") * 1000 >= total)  # at most 1000 groups are so large
    return placed.select(
        F.col("id").alias(id_column), F.when(F.col("stays").isNull(), F.col("id")).otherwise(F.col("stays.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("row") == F.col("stays.row"), F.lit(True)).alias("kept"), "text_sha256")
