"""Collocations: phrases of a language whose words occur together more than apart.

Phrases are found by partitioned mining. A phrase that is frequent overall is
frequent in at least one shard of the texts, if the bound is lowered to the
shard's part of all words. So each shard is mined completely at its own bound,
the phrases that pass anywhere are candidates, and these are counted over all
shards. With many shards the lowered bound is a single occurrence, which all
phrases of a shard pass. Their union is then exchanged as hash classes with
counts, a few bytes each, and the phrases of frequent classes are candidates.
What may be in a list is narrowed beforehand: a frequent phrase has frequent
words, and one of three or four words has frequent pairs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .tables import BitSet, join_groups, portions

UPPER, ENDS = bytes(range(65, 91)), b".,;:!?\x0b\x0c\r"
#: A-Z lower-cased, whatever ends a piece as a line end.
FOLD = bytes.maketrans(UPPER + ENDS, UPPER.lower() + b"\n" * len(ENDS))
#: Stands for a line end once all full stops have been folded away.
BORDER = b"."
LONGEST = 4
WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]
#: With so many words for each occurrence of the bound, a shard's own bound is one.
SHARD_WORDS = 500_000
BITS, MAX_WORDS = 27, 400_000
#: Hash classes of phrases: about one for each word, within these powers of two; those of one area are added up together.
CLASS_BITS, AREA_BITS, AT_ONCE = (20, 29), 16, 1 << 23


def _tokens(texts: list[str]) -> list[bytes]:
    """The words of all texts, with a BORDER wherever a piece ends."""
    return "\n".join(texts).encode().translate(FOLD).replace(b"\n", b" . ").split()


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[str]]]:
    """Texts of each language in a batch of (language, text)."""
    texts: dict[str, list[str]] = {}
    for language, text in zip(*(column.to_pylist() for column in batch.columns)):
        texts.setdefault(language, []).append(text)
    return iter(texts.items())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in portions(whole, 1)):
        for language, texts in _by_language(batch):
            counts = Counter(_tokens(texts))
            counts.pop(BORDER, None)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(counts), pa.string()), pa.array(list(counts), pa.binary()).cast(pa.string()),
                                              pa.array(counts.values(), pa.int64())], ["language", "word", "n"])


class WordKeys(dict):
    """Keys of a language's words, the same as Spark's xxhash64(salt, language, word); 0 is the border's."""

    def __init__(self, salt: str, language: str):
        super().__init__({BORDER: 0})
        self.seed = xxhash.xxh64_intdigest(language, xxhash.xxh64_intdigest(salt, 42))

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
            self[BORDER] = 0
        found = self[word] = xxhash.xxh64_intdigest(word, self.seed)
        return found


def _turned(key: np.ndarray, bits: int) -> np.ndarray:
    return key << np.uint64(bits) | key >> np.uint64(64 - bits) if bits else key


def _mixed(keys: list[np.ndarray]) -> np.ndarray:
    """One key for each phrase, given the keys of its words."""
    return np.bitwise_xor.reduce([_turned(key, 15 * k) for k, key in enumerate(keys)])


def _mixed_column() -> Column:
    mixed = F.col(WORDS[0])
    for k, name in enumerate(WORDS[1:], 1):
        mixed = mixed.bitwiseXOR(F.shiftleft(name, 15 * k).bitwiseOR(F.shiftrightunsigned(name, 64 - 15 * k)))
    return mixed


def _phrases(words: np.ndarray, frequent: BitSet, pairs: BitSet | None) -> tuple[list[np.ndarray], np.ndarray]:
    """Word keys, one array for each place, and counts of the distinct phrases in a shard's words.

    Without pairs these are the phrases of two words, with them those of three and four.
    """
    codes, distinct = pd.factorize(words)
    known = (distinct != 0) & frequent.may_have(distinct)
    allowed = known[codes]
    at = np.flatnonzero(allowed[:-1] & allowed[1:])
    code, size = codes.astype(np.int64), np.int64(len(distinct))
    number, pair = pd.factorize(code[at] * size + code[at + 1])
    first, second = distinct[pair // size], distinct[pair % size]
    none = np.zeros(len(pair), np.uint64)
    if pairs is None:
        return [first, second, none, none], np.bincount(number, minlength=len(pair))
    of = np.full(len(words) + 2, -1, np.int64)  # the pair that begins at each word, if it may be frequent
    of[at] = np.where(pairs.may_have(_mixed([first, second]))[number], number, -1)
    found = []
    for length in (3, 4):
        at = np.flatnonzero((of[:-2] >= 0) & (of[1:-1] >= 0) & ((of[2:] >= 0) | (length == 3)))
        number, phrase = pd.factorize(of[at] * size + code[at + 2] if length == 3 else of[at] * np.int64(len(pair)) + of[at + 2])
        head, tail = np.divmod(phrase, size if length == 3 else np.int64(max(len(pair), 1)))
        last = [distinct[tail], np.zeros(len(phrase), np.uint64)] if length == 3 else [first[tail], second[tail]]
        found.append(([first[head], second[head], *last], np.bincount(number, minlength=len(phrase))))
    return [np.concatenate(column) for column in zip(*(keys for keys, _ in found))], np.concatenate([n for _, n in found])


class Miner:
    """Lists the phrases of all shards of (language, text)."""

    def __init__(self, texts: DataFrame, salt: str, minimum: int, n_words: int, frequent: BitSet, pairs: BitSet | None = None):
        self.texts, self.salt, self.minimum, self.n_words = texts, salt, minimum, n_words
        self.context = texts.sparkSession.sparkContext
        self.sieves = self.context.broadcast((frequent, pairs))

    def shards(self) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[list[np.ndarray], np.ndarray, int]]]:
        """A function from batches to the phrases, their counts and the number of words of each shard."""
        salt, sieves = self.salt, self.sieves

        def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], np.ndarray, int]]:
            keys: dict[str, WordKeys] = {}
            for batch in (part for whole in batches for part in portions(whole, 1)):
                shard = []
                for language, some in _by_language(batch):
                    key_of = keys.setdefault(language, WordKeys(salt, language))
                    tokens = _tokens(some)
                    shard += [np.fromiter(map(key_of.__getitem__, tokens), np.uint64, len(tokens)), np.zeros(1, np.uint64)]
                words = np.concatenate(shard)
                yield *_phrases(words, *sieves.value), int((words != 0).sum())

        return mine

    def _listed(self, keep: Callable[[list[np.ndarray], np.ndarray, int], np.ndarray]) -> DataFrame:
        mine = self.shards()

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for found, counts, size in mine(batches):
                kept = keep(found, counts, size)
                yield pa.RecordBatch.from_arrays([*(pa.array(column[kept].view(np.int64)) for column in found), pa.array(counts[kept])], [*WORDS, "n"])

        return self.texts.mapInArrow(rows, ", ".join(f"{name} bigint" for name in [*WORDS, "n"]))

    def _frequent_classes(self) -> BitSet:
        """Hash classes whose phrases together reach the bound."""
        bits = min(max(self.n_words.bit_length(), CLASS_BITS[0]), CLASS_BITS[1])
        mine, minimum = self.shards(), self.minimum

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size = [], 0
            for found, counts, _ in mine(batches):
                held.append((_mixed(found) >> np.uint64(64 - bits), counts))
                size += len(counts)
                if size >= AT_ONCE:
                    yield areas(held)
                    held, size = [], 0
            if size:
                yield areas(held)

        def areas(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            places, counts = map(np.concatenate, zip(*held))
            order = np.argsort(places)
            places = places[order]
            first = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
            places, counts = places[first], np.minimum(np.add.reduceat(counts[order], first), minimum).astype("<u4")
            area = places >> np.uint64(AREA_BITS)
            edges = np.append(np.flatnonzero(np.append(True, area[1:] != area[:-1])), len(area))
            cut = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(area[edges[:-1]].astype(np.int64)), cut(places.astype("<u2")), cut(counts)], ["area", "places", "counts"])

        def add_up(rows: pa.Table) -> pa.Table:
            total = np.zeros(1 << AREA_BITS, np.int64)
            for places, counts in zip(rows.column("places"), rows.column("counts")):
                total[np.frombuffer(places.as_py(), "<u2")] += np.frombuffer(counts.as_py(), "<u4")
            frequent = np.packbits(total >= minimum, bitorder="little").tobytes()
            return pa.table({"area": rows.column("area")[:1], "frequent": pa.array([frequent])})

        found = (self.texts.mapInArrow(count, "area bigint, places binary, counts binary").groupBy("area")
                 .applyInArrow(add_up, "area bigint, frequent binary").toArrow())
        words = np.zeros((1 << bits - AREA_BITS, 1 << AREA_BITS - 6), "<u8")
        for area, frequent in zip(found.column("area"), found.column("frequent")):
            words[area.as_py()] = np.frombuffer(frequent.as_py(), "<u8")
        return BitSet(words.reshape(-1), bits)

    def frequent_phrases(self) -> DataFrame:
        """(w1 ... w4, n) of the phrases that reach the bound; w3 and w4 are 0 in shorter ones."""
        n_words, minimum = self.n_words, self.minimum
        if n_words < minimum * SHARD_WORDS:
            own_bound = lambda found, counts, size: counts * n_words >= minimum * size
            candidates = BitSet.of(self._listed(own_bound).select(_mixed_column().alias("key")), BITS)
        else:
            candidates = self._frequent_classes()
        sent = self.context.broadcast(candidates)
        listed = self._listed(lambda found, counts, size: sent.value.may_have(_mixed(found)))
        return listed.groupBy(*WORDS).agg(F.sum("n").alias("n")).where(F.col("n") >= minimum).checkpoint()


def _part(start: int, length: int) -> Column:
    """Keys of a part of a phrase, as a struct like those of whole phrases."""
    return F.struct(*[F.col(WORDS[start + k]).alias(name) if k < length else F.lit(0).cast("bigint").alias(name) for k, name in enumerate(WORDS)])


def _word_table(texts: DataFrame) -> tuple[str, DataFrame]:
    """(language, word, n, key) of all words, and the salt under which all keys differ."""
    counts = texts.mapInArrow(_count_words, "language string, word string, n bigint").groupBy("language", "word").agg(F.sum("n").alias("n")).checkpoint()
    number = 0
    while True:
        words = counts.withColumn("key", F.xxhash64(F.lit(str(number)), "language", "word"))
        if words.unionByName(words.limit(1).withColumn("key", F.lit(0).cast("bigint"))).groupBy("key").count().where("count > 1").isEmpty():
            return str(number), words
        number += 1


def collocations(documents: DataFrame, text: str = "text", language: str = "lang", minimum: int = 30, top: int = 2000,
                 absorbed: int = 80) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the `top` phrases of two to four words of each language.

    A-Z are lower-cased. Texts are cut into pieces at . , ; : ! ? and line
    ends, and these into words at blanks and tabs; no phrase crosses a piece. a
    is how often a phrase occurs, at least `minimum`; n counts all words of the
    language. The phrase is cut in two where the parts hold together least: l
    and r are their occurrences, and the score is 2,000,000 a / (l + r), rounded
    down; of equal cuts the first counts. A phrase is left out if a longer one
    that contains it occurs at least `absorbed` percent as often. Equal scores
    are ordered by a, then by phrase. Null languages are `und`; null texts have
    no words; copies and repeated rows all count. Without frequent phrases
    there are no rows.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.coalesce(F.col(language).cast("string"), F.lit("und")).alias("language"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    salt, words = _word_table(texts)
    n_words = words.agg(F.sum("n")).first()[0] or 0
    many = words.where(F.col("n") >= minimum)
    frequent = BitSet.of(many.select("key"), BITS)
    pairs = Miner(texts, salt, minimum, n_words, frequent).frequent_phrases()
    longer = Miner(texts, salt, minimum, n_words, frequent, BitSet.of(pairs.select(_mixed_column().alias("key")), BITS)).frequent_phrases()
    phrases = pairs.unionByName(longer)

    zero = F.lit(0).cast("bigint")
    known = many.select(F.col("key").alias("w1"), *[zero.alias(name) for name in WORDS[1:]], "n", "language").unionByName(
        phrases.withColumn("language", F.lit(None).cast("string")))
    part = F.struct(*WORDS)
    exact = lambda column: F.col(column).cast("decimal(20,0)")
    # Parts with a 10,000th of all words are at most 10,000 for each length.
    often = lambda n: F.col(n) * 10_000 >= n_words
    cuts = phrases.select(part.alias("phrase"), F.col("n").alias("a"), F.inline(F.array_compact(F.array(
        F.struct(F.lit(1).alias("cut"), _part(0, 1).alias("left"), F.when(F.col("w4") != 0, _part(1, 3)).when(F.col("w3") != 0, _part(1, 2))
                 .otherwise(_part(1, 1)).alias("right")),
        F.when(F.col("w3") != 0, F.struct(F.lit(2).alias("cut"), _part(0, 2).alias("left"), F.when(F.col("w4") != 0, _part(2, 2))
                                          .otherwise(_part(2, 1)).alias("right"))),
        F.when(F.col("w4") != 0, F.struct(F.lit(3).alias("cut"), _part(0, 3).alias("left"), _part(3, 1).alias("right")))))))
    cuts = join_groups(cuts, known.select(part.alias("left"), F.col("n").alias("l"), "language"), ["left"], often("l"))
    cuts = join_groups(cuts, known.select(part.alias("right"), F.col("n").alias("r")), ["right"], often("r"))
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    scored = cuts.groupBy("phrase", "a").agg(F.max("language").alias("language"), F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    inside = phrases.where("w3 != 0").select(F.col("n").alias("around"), F.explode(F.array_compact(F.array(
        _part(0, 2), _part(1, 2), *[F.when(F.col("w4") != 0, _part(at, length)) for at, length in ((2, 2), (0, 3), (1, 3))]))).alias("phrase"))
    scored = scored.join(inside.groupBy("phrase").agg(F.max("around").alias("around")), "phrase", "left").where(
        F.col("around").isNull() | (exact("around") * 100 < exact("a") * absorbed))

    # Ties at the end of the list are kept until the texts are known.
    by_score = Window.partitionBy("language").orderBy(F.desc("best.score"), F.desc("a"))
    listed = scored.withColumn("place", F.rank().over(by_score)).where(F.col("place") <= top).drop("place")
    spelled = (listed.select("phrase", F.posexplode(F.array(*[F.col("phrase")[name] for name in WORDS])).alias("at", "key")).where("key != 0")
               .join(many.select("key", "word"), "key").groupBy("phrase")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("text")))
    totals = words.groupBy("language").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("best.score"), F.desc("a"), "text"))
    return (listed.join(spelled, "phrase").withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= top).join(totals, "language")
            .select(F.col("language").alias("lang"), "rank", F.col("text").alias("phrase"), "a", F.col("best.l").alias("l"), F.col("best.r").alias("r"),
                    "n", F.col("best.score").alias("score")))
