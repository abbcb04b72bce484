"""Helpers for tables of any size: portions of a batch, fixed-size bit sets, and joins that no large group slows down."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PORTION = 4 << 20


def portions(batch: pa.RecordBatch, text: int, size: int = PORTION) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about `size` bytes of text, which bounds the arrays made of them."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(batch):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        yield batch.slice(at, stop - at)
        at = stop


class BitSet:
    """Which leading `bits` bits some keys have. It is of a fixed size; a fuller one only excludes less."""

    def __init__(self, words: np.ndarray, bits: int):
        self.words, self.shift = words.view(np.uint64), np.uint64(64 - bits)

    @classmethod
    def of(cls, keys: DataFrame, bits: int) -> "BitSet":
        """keys has one bigint column."""
        name = keys.columns[0]
        one = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{name}`, {64 - bits}) & 63 as int))")
        found = keys.groupBy(F.shiftrightunsigned(name, 70 - bits).alias("word")).agg(F.bit_or(one).alias("bits")).toArrow()
        words = np.zeros(1 << bits - 6, np.int64)
        words[found.column("word").to_numpy()] = found.column("bits").to_numpy()
        return cls(words, bits)

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        """False for keys (as unsigned 64-bit integers) that the table surely lacks."""
        place = keys >> self.shift
        return self.words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], large: Column) -> DataFrame:
    """rows with the columns of groups (one row for each key), null where there is no group.

    large tells the groups that many rows belong to. The caller sees to it that
    they are few: they are broadcast, so that their rows stay where they are.
    The others are joined by a shuffle.
    """
    few = F.broadcast(groups.where(large))
    others = rows.join(few.select(*keys), keys, "left_anti").join(groups.where(~large), keys, "left")
    return rows.join(few, keys).unionByName(others)
