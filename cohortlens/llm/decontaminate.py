"""Benchmark decontamination: find passages of test questions and answers in documents.

Documents and benchmark items are normalised to words. An Aho-Corasick
automaton holds short pieces of the items, taken at regular distances so that
every window of `window` consecutive item words contains a whole piece: it
needs about one node for each benchmark word, not for each word of each
window. A document is scanned once; where a piece occurs, the agreement with
its item is followed in both directions, and a run of at least a whole window
is a hit. Word positions are mapped back to offsets in the original text.
"""

from __future__ import annotations

import hashlib
import pickle
import re
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

#: ASCII letters lower-cased, other ASCII characters outside 0-9 and a-z as blanks; the bytes of all others stay.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
WORD = re.compile(rb"[^ ]+")
UNKNOWN = "\0"
#: Benchmark words that one automaton takes; more items are scanned for in further passes.
BLOCK_WORDS = 500_000
RESULT = "struct<n_words:bigint,n_hit:bigint,item_ids:array<string>,spans:array<struct<start:bigint,end:bigint>>>"


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


class Automaton:
    """Items as strings with one character a word, and the automaton over their pieces."""

    kept: dict[str, "Automaton"] = {}

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.window, self.piece = window, (window + 1) // 2
        self.letters: dict[bytes, str] = {}
        self.items: list[tuple[str, str]] = []
        places: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            coded = "".join([self.letters.setdefault(w, self._letter(len(self.letters))) for w in _words(text)])
            if not coded:
                continue
            size = self.piece if len(coded) >= window else len(coded)
            for at in range(0, len(coded) - size + 1, size):
                places.setdefault(coded[at:at + size], []).append((len(self.items), at))
            self.items.append((item_id, coded))
        self.pieces = ahocorasick.Automaton()
        for piece, found_at in places.items():
            self.pieces.add_word(piece, (len(piece), found_at))
        if places:
            self.pieces.make_automaton()

    @staticmethod
    def _letter(number: int) -> str:
        """A character for the word of this number; surrogates are left out."""
        return chr(number + 1 if number + 1 < 0xD800 else number + 1 + 0x800)

    def find(self, coded: str) -> tuple[list[tuple[int, int]], set[str]]:
        """Ranges of hit words, sorted and merged, and the ids of the items they come from."""
        runs: set[tuple[int, int]] = set()
        ids: set[str] = set()
        followed: dict[tuple[int, int], int] = {}  # item and its shift against the text -> end of the last run
        for end, (size, places) in self.pieces.iter(coded) if self.items else ():
            for number, at in places:
                item_id, item = self.items[number]
                start = end + 1 - size
                if followed.get((number, start - at), -1) > end:
                    continue
                left, right = 0, 0
                while left < min(at, start) and item[at - left - 1] == coded[start - left - 1]:
                    left += 1
                while end + 1 + right < len(coded) and at + size + right < len(item) and item[at + size + right] == coded[end + 1 + right]:
                    right += 1
                followed[number, start - at] = end + 1 + right
                if left + size + right >= min(self.window, len(item)):
                    runs.add((start - left, end + 1 + right))
                    ids.add(item_id)
        merged: list[tuple[int, int]] = []
        for start, end in sorted(runs):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        return merged, ids

    def scan(self, text: str | None) -> dict:
        words = _words(text)
        runs, ids = self.find("".join(map(self.letters.get, words, repeat(UNKNOWN))))
        return {"n_words": len(words), "n_hit": sum(end - start for start, end in runs),
                "item_ids": sorted(ids), "spans": self._offsets(text, runs) if runs else []}

    @staticmethod
    def _offsets(text: str, runs: list[tuple[int, int]]) -> list[dict]:
        """Code point offsets in the original text; folding keeps every byte in its place."""
        raw = text.encode()
        bounds = [m.span() for m in WORD.finditer(raw.translate(FOLD))]
        spans, byte, point = [], 0, 0
        for start, end in runs:
            edges = []
            for to in (bounds[start][0], bounds[end - 1][1]):
                point += sum(b & 0xC0 != 0x80 for b in raw[byte:to])
                byte = to
                edges.append(point)
            spans.append({"start": edges[0], "end": edges[1]})
        return spans


def item_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[list[tuple[str, str | None]]]:
    """The items in blocks of at most `block_words` words, or one item if it has more; one block is held at a time."""
    block, size = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        n = len(_words(text))
        if block and size + n > block_words:
            yield block
            block, size = [], 0
        block.append((item_id or "", text))
        size += n
    yield block


def find_contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "contamination",
                       window: int = 13, block_words: int = BLOCK_WORDS) -> DataFrame:
    """documents with a struct column `into`: n_words, n_hit, item_ids and spans.

    Words are runs of 0-9, a-z (A-Z lower-cased) and all characters outside
    ASCII. An item's windows are its runs of `window` consecutive words, or all
    its words if it has fewer. n_hit counts the document words inside any
    occurrence of a window, item_ids are the items these come from, sorted as
    strings, and spans are the hit words' code point offsets in the original
    text. A null or wordless text has no words and no hits; a null or wordless
    item has no windows; items that repeat an id count once; a null item_id is
    the empty string. An empty benchmark hits nothing. A column `into` is
    replaced; all others stay.
    """
    spark, found = documents.sparkSession, None
    for block in item_blocks(benchmark, block_words):
        if found is not None:  # what earlier blocks found is written, so that a worker holds one automaton at a time
            checkpoint_root(spark)
            found = found.checkpoint()
        found = _scan_for(found if found is not None else documents.drop(into), block, text, into, window, again=found is not None)
    return found


def _scan_for(documents: DataFrame, items: list[tuple[str, str | None]], text: str, into: str, window: int, again: bool) -> DataFrame:
    sent = documents.sparkSession.sparkContext.broadcast((items, window))
    key = hashlib.md5(pickle.dumps((items, window))).hexdigest()

    def automaton() -> Automaton:
        if key not in Automaton.kept:
            Automaton.kept.clear()
            Automaton.kept[key] = Automaton(*sent.value)
        return Automaton.kept[key]

    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        found = automaton()
        return pa.array([found.scan(t.as_py()) for t in texts], _arrow_result())

    @F.arrow_udf(RESULT)
    def scan_again(texts: pa.Array, before: pa.Array) -> pa.Array:
        found = automaton()
        return pa.array([_union(t.as_py(), found.scan(t.as_py()), b.as_py()) for t, b in zip(texts, before)], _arrow_result())

    return documents.withColumn(into, scan_again(F.col(text), F.col(into)) if again else scan(F.col(text)))


def _union(text: str | None, new: dict, old: dict) -> dict:
    """Both results of one text, words that both hit counted once."""
    if not old["n_hit"] or not new["n_hit"]:
        return old if old["n_hit"] else new
    spans: list[dict] = []
    for span in sorted([*old["spans"], *new["spans"]], key=lambda s: (s["start"], s["end"])):
        if spans and span["start"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], span["end"])
        else:
            spans.append(dict(span))
    return {"n_words": new["n_words"], "n_hit": sum(len(_words(text[s["start"]:s["end"]])) for s in spans),
            "item_ids": sorted({*old["item_ids"], *new["item_ids"]}), "spans": spans}


def _arrow_result() -> pa.DataType:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string())), ("spans", pa.list_(span))])
