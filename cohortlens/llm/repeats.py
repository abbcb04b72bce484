"""Long passages that occur more than once, within a document or across documents, found by recompression.

In every round neighbouring symbols (at first words) are named as pairs: a
symbol's own hash decides whether it can only open or only close a pair, and a
pair's name is a hash of its two names. Equal passages thereby get equal
symbols everywhere except close to their ends, without any exchange between
tasks. What stays a border between symbols after the last round is a place
that both copies of a passage have in common. Every window of words is filed
under one such place; only windows whose place occurs twice are compared in
full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .columns import unused_name
from .tables import portions

NOWHERE = np.uint64(0xFFFFFFFFFFFFFFFF)
FILTER_BITS = 27
MAX_WORDS = 400_000


class WordHashes(dict):
    """Numbers of words, under which `hashes` has two independent 64-bit hashes of each; forgotten beyond MAX_WORDS."""

    def __init__(self) -> None:
        super().__init__()
        self.hashes: tuple[list[int], list[int]] = ([], [])

    def __missing__(self, word: bytes) -> int:
        found = self[word] = len(self)
        for seed, hashes in enumerate(self.hashes):
            hashes.append(xxhash.xxh64_intdigest(word, seed))
        return found

    def of(self, words: Iterable[bytes], count: int) -> list[np.ndarray]:
        """Both hashes of all words."""
        if len(self) >= MAX_WORDS:
            self.clear()
            self.hashes = ([], [])
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, count)
        return [np.array(hashes, np.uint64)[numbers] for hashes in self.hashes]


WORD_HASHES = WordHashes()


def _named(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A name for each pair of names."""
    mixed = (left ^ (left >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _span_names(words: np.ndarray, length: int) -> np.ndarray:
    """The name of the `length` words from each position on; shorter than words by length - 1."""
    found, size, power, have = None, 0, words, 1
    while True:
        if length & have:
            found = power if found is None else _named(found[:len(words) - size - have + 1], power[size:])
            size += have
        if size == length:
            return found
        power = _named(power[:-have], power[have:]) if len(power) > have else power[:0]
        have *= 2


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick (minimum or maximum) over each `width` consecutive values."""
    have = 1
    while 2 * have <= width:
        values = pick(values[:-have], values[have:])
        have *= 2
    rest = width - have
    return pick(values[:-rest], values[rest:]) if rest else values


def _borders(words: np.ndarray, first: np.ndarray, rounds: int) -> np.ndarray:
    """Positions where a symbol begins after all rounds; first marks the first word of each document."""
    at, names = np.arange(len(words)), words
    for _ in range(rounds):
        opens = names >> np.uint64(63) == 0
        paired = opens[:-1] & ~opens[1:] & ~first[at[1:]]
        heads = np.append(paired, False)
        names = np.where(heads, _named(names, np.append(names[1:], NOWHERE)), _named(names, names))
        stays = ~np.insert(paired, 0, False)
        at, names = at[stays], names[stays]
    return at


class Windows:
    """All windows of a batch of texts: the place each is filed under, and its name."""

    def __init__(self, texts: list[str | None], length: int):
        margin, rounds = length // 5, max(0, (length + 1).bit_length() - 3)
        split = [(t or "").encode().split() for t in texts]
        self.sizes = np.array([len(w) for w in split], np.int64)
        words, others = WORD_HASHES.of(chain.from_iterable(split), int(self.sizes.sum()))
        ends = np.cumsum(self.sizes)
        self.document = np.repeat(np.arange(len(split)), self.sizes)
        self.place_of_word = np.arange(len(words)) - np.repeat(ends - self.sizes, self.sizes)
        count = len(words) - length + 1
        self.names = self.checks = self.keys = self.places = np.empty(0, np.uint64)
        self.valid = np.empty(0, bool)
        if count < 1:
            return
        self.valid = self.document[:count] == self.document[length - 1:]
        self.names, self.checks = _span_names(words, length), _span_names(others, length)
        around = np.full(len(words) + 1, NOWHERE)  # name of the words round each border, where they are all of one document
        borders = _borders(words, self.place_of_word == 0, rounds)
        borders = borders[(borders >= margin) & (borders + margin <= len(words))]
        if margin:
            borders = borders[self.document[borders - margin] == self.document[borders + margin - 1]]
            around[borders] = _span_names(words, 2 * margin)[borders - margin] >> np.uint64(1)
        else:
            around[borders] = 0
        width = length + 1 - 2 * margin
        self.keys = _sliding(around[margin:len(around) - margin], width, np.minimum)
        reached = np.concatenate([np.zeros(width - 1, np.uint64), np.where(self.valid, self.keys + np.uint64(1), np.uint64(0)), np.zeros(width - 1, np.uint64)])
        chosen = _sliding(reached, width, np.maximum) == around[margin:len(around) - margin] + np.uint64(1)
        self.places = around[margin:len(around) - margin][chosen & (around[margin:len(around) - margin] != NOWHERE)]


def _repeated_places(texts: DataFrame, length: int, filter_bits: int) -> np.ndarray:
    """A bit for each hash range of places: whether it has a place that occurs twice. Its size is fixed."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in portions(whole, 0)):
            places, counts = np.unique(Windows(batch.column(0).to_pylist(), length).places, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(places.view(np.int64)), pa.array(counts)], ["place", "n"])

    twice = texts.mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).where("n > 1")
    bit = F.shiftrightunsigned("place", 63 - filter_bits)
    words = (twice.groupBy(F.shiftright(bit, 6).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(place, {63 - filter_bits}) & 63 as int))")).alias("bits")).toArrow())
    bits = np.zeros(max(1, 1 << filter_bits - 6), np.int64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bits.view(np.uint64)


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text: str = "text", into: str = "repeats",
                   window: int = 35, filter_bits: int = FILTER_BITS, name_bits: int = 64) -> DataFrame:
    """documents with a struct column `into`: n_words, n_removed and kept, the text without repeated passages.

    Words are split at ASCII white space. A word is removed if it lies in a
    window of `window` words that also starts anywhere else, in the same
    document or another one; all copies are removed, judged on the input. kept
    has the other words, joined by blanks. Null and empty texts have no words.
    Repeated rows are copies of each other. Windows are the same if two
    independent hashes of 64 bits are; name_bits is what is used of the first
    one. The filter of places that occur twice has 2**filter_bits bits
    whatever the size of the input; a fuller one only lets more windows be
    compared. A column `into` is replaced; all others stay.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    spark = documents.sparkSession
    key, starts = unused_name(documents, "document_key"), unused_name(documents, "repeat_starts")
    keyed = documents.drop(into).withColumn(key, F.xxhash64(F.col(id_column), F.col(text)))
    repeated = spark.sparkContext.broadcast(_repeated_places(documents.select(text), window, filter_bits))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in portions(whole, 1)):
            found = Windows(batch.column(1).to_pylist(), window)
            at = np.flatnonzero(found.valid)
            bit = found.keys[at] >> np.uint64(63 - filter_bits)
            at = at[repeated.value[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) == 1]
            names, checks = found.names[at] >> np.uint64(64 - name_bits), found.checks[at]
            order = np.lexsort((checks, names))
            at, names, checks = at[order], names[order].view(np.int64), checks[order].view(np.int64)
            first = np.flatnonzero(np.append(True, (names[1:] != names[:-1]) | (checks[1:] != checks[:-1]))[:len(at)])
            counts = np.diff(np.append(first, len(at)))
            here, known, twice = batch.column(0).to_numpy()[found.document[at]], np.repeat(counts, counts) > 1, first[counts > 1]
            none = pa.nulls(len(twice), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.where(known, here, names), names[twice]])), pa.array(np.concatenate([np.where(known, 0, checks), checks[twice]])),
                 pa.concat_arrays([pa.array(here), none]), pa.concat_arrays([pa.array(found.place_of_word[at]), none]),
                 pa.array(np.concatenate([1 + known, np.full(len(twice), 2)]))], ["window", "check", "document", "start", "n"])

    # Windows that occur twice in one portion of a task are settled there: they are dealt out by document, and one
    # row tells the other tasks. A passage that very many documents share thus gives a row for each portion only.
    windows = keyed.select(key, text).mapInArrow(compare, "window bigint, check bigint, document bigint, start bigint, n bigint")
    repeated_windows = (windows.withColumn("n", F.sum("n").over(Window.partitionBy("window", "check")))
                        .where("n > 1 and document is not null"))
    by_document = repeated_windows.groupBy(F.col("document").alias(key)).agg(F.collect_list(F.col("start").cast("int")).alias(starts))

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,kept:string>")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, starts):
            words = (text.as_py() or "").encode().split()
            edges = np.zeros(len(words) + 1, np.int64)
            if found.is_valid:
                first = np.unique(found.values.to_numpy())
                edges[first] += 1
                edges[first + window] -= 1
            keep = np.cumsum(edges)[:-1] == 0
            rows.append((len(words), int(len(words) - keep.sum()), b" ".join([w for w, k in zip(words, keep) if k]).decode()))
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["n_words", "n_removed", "kept"])

    return keyed.join(by_document, key, "left").withColumn(into, cut(F.col(text), F.col(starts))).drop(key, starts)
