"""Byte-level BPE encoding and decoding of a text column.

A piece of text is encoded by longest match with backtracking. Two tokens can be
neighbours if merging would leave them apart. After each token comes the longest
one that can follow it; where none can, the token before is taken back for a
shorter one, so no token is final before the piece ends. There is one way through
a piece, and it is the encoding. Which tokens can be neighbours is worked out when
a text first needs it.

Decoding looks the bytes of every id up and turns them into text with an
incremental UTF-8 state machine, so that characters split over tokens, or over
blocks of tokens, come out whole.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Callable, Iterable

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Unicode white space, as the split pattern understands it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the blank before it, or white space: no piece of text crosses these.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: The pieces of a chunk that are encoded separately.
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+")
#: What a worker remembers: transitions, and bytes of encoded chunks and pieces. Beyond these it starts anew.
MAX_TRANSITIONS, MAX_BYTES = 400_000, 72 << 20
#: Memory that an entry takes besides its characters and ids, in bytes.
ENTRY_BYTES = 200
NEVER = 1 << 60


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TokenBytes(dict):
    """Bytes by id; an id outside the vocabulary is one byte that no UTF-8 text has."""

    def __missing__(self, rank: int) -> bytes:
        return b"\xff"


class LongestMatch:
    """The merges of a rank table as the tokens that can follow each other, worked out lazily.

    Bytes are handled as the characters of the same number, which is what the trie of all tokens takes.
    """

    def __init__(self, ranks: dict[bytes, int]):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the rank table has no token for the bytes {missing}")
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.trie = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self.ranks:
            self.trie.add_word(token)
        self.longest = max(map(len, self.ranks))
        self.halves: dict[int, tuple[int, int]] = {}
        self.follows: dict[int, bool] = {}

    def _halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes this one, or twice -1 for a token that no merge makes."""
        known = self.halves.get(token)
        if known is None:
            parts, rank_of = list(self.tokens[token]), self.ranks.get
            while len(parts) > 2:
                ranks = [rank_of(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                at = ranks.index(min(ranks))
                if ranks[at] == NEVER:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            known = self.halves[token] = (rank_of(parts[0]), rank_of(parts[1])) if len(parts) == 2 else (-1, -1)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two neighbouring tokens gives just these two.

        Goes back in time over the symbols that touch at the border. Two of
        them merge if their merge ranks before those that made the symbols
        they became part of; at the same rank the merge further left is first.
        """
        left_end = right_end = NEVER
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right], NEVER)
            if across < left_end and across <= right_end and across != NEVER:
                return False
            left_made = left if len(self.tokens[left]) > 1 else -1
            right_made = right if len(self.tokens[right]) > 1 else -1
            if left_made == right_made == -1:
                return True
            if left_made > right_made:
                left, left_end = self._halves(left)[1], left
            else:
                right, right_end = self._halves(right)[0], right

    def _transition(self, last: int, token: int) -> bool:
        """Whether an encoding can have these neighbours; one whose neighbours all can is the encoding."""
        if len(self.follows) >= MAX_TRANSITIONS:
            self.follows.clear()
        known = self._halves(token)[0] >= 0 or len(self.tokens[token]) == 1
        known = self.follows[last << 32 | token] = known and (last < 0 or self._stay_apart(last, token))
        return known

    def encode(self, piece: bytes) -> list[int]:
        text = piece.decode("latin-1")
        rank_of, reach, follows = self.ranks.get, self.trie.longest_prefix, self.follows.get
        whole = rank_of(text)
        if whole is not None:
            return [whole]
        ids: list[int] = []
        starts: list[int] = []
        stuck: set[int] = set()  # places after which no tokens fit
        at, last, size = 0, -1, len(text)
        end = reach(text)
        while at < size:
            while end > at:  # the longest token first
                token = rank_of(text[at:end])
                if token is not None and end not in stuck:
                    allowed = follows(last << 32 | token)
                    if allowed or allowed is None and self._transition(last, token):
                        ids.append(token)
                        starts.append(at)
                        at, last = end, token
                        end += reach(text[end:end + self.longest])
                        break
                end -= 1
            else:  # no token can follow here: the one before was too long
                stuck.add(at)
                ids.pop()
                end, at = at - 1, starts.pop()
                last = ids[-1] if ids else -1
        return ids


class Utf8Stream:
    """Incremental UTF-8: text for the bytes given so far, keeping back an unfinished last character."""

    def __init__(self) -> None:
        self.kept = b""

    def feed(self, data: bytes, last: bool = False) -> str:
        data = self.kept + data
        cut = len(data) if last else len(data) - self._unfinished(data)
        self.kept = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    @staticmethod
    def _unfinished(data: bytes) -> int:
        """Length of a character at the end that has begun but lacks bytes."""
        for back in range(1, min(3, len(data)) + 1):
            byte = data[-back]
            if byte & 0xC0 != 0x80:  # a first byte: 110xxxxx, 1110xxxx and 11110xxx announce 2, 3 and 4 bytes
                need = 2 if byte >> 5 == 0b110 else 3 if byte >> 4 == 0b1110 else 4 if byte >> 3 == 0b11110 else 1
                return back if need > back else 0
        return 0


class Remembered(dict):
    """Ids of each string as consecutive 32-bit integers, worked out when first asked for and kept within `max_bytes`.

    What was asked for since the first half of the room was full survives when the second half is.
    """

    def __init__(self, work_out: Callable[[str], bytes], max_bytes: int = MAX_BYTES):
        super().__init__()
        self.work_out, self.half, self.bytes, self.before = work_out, max_bytes // 2, 0, {}

    def __missing__(self, text: str) -> bytes:
        ids = self.before.get(text)
        if ids is None:
            ids = self.work_out(text)
        size = 4 * len(text) + len(ids) + ENTRY_BYTES
        if self.bytes + size > self.half:
            self.before, self.bytes = dict(self), 0
            self.clear()
        if size <= self.half:
            self[text] = ids
            self.bytes += size
        return ids


class Encoder:
    """Encodes whole texts; each worker process builds one and keeps it."""

    def __init__(self, ranks: dict[bytes, int]):
        self.match = LongestMatch(ranks).encode
        self.known = Remembered(self._work_out)

    def _work_out(self, chunk: str) -> bytes:
        """The ids of a chunk; a piece is a chunk of one piece, so that both are remembered in one place."""
        pieces = PIECE.findall(chunk)
        if len(pieces) > 1:
            return b"".join(map(self.known.__getitem__, pieces))
        ids = self.match(chunk.encode())
        return struct.pack(f"<{len(ids)}i", *ids)

    def encode(self, text: str) -> bytes:
        """The ids as consecutive 32-bit integers."""
        return b"".join(map(self.known.__getitem__, CHUNK.findall(text)))


class Decoder:
    """Decodes whole texts; it needs no more than the bytes of each token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.token_bytes = TokenBytes({rank: token for token, rank in ranks.items()})

    def decode(self, ids: Iterable[int], block: int = 4096) -> str:
        ids, stream, bytes_of = list(ids), Utf8Stream(), self.token_bytes.__getitem__
        out = [stream.feed(b"".join(map(bytes_of, ids[at:at + block])))
               for at in range(0, len(ids), block)]
        return "".join([*out, stream.feed(b"", last=True)])


#: The last encoder and decoder of this process, with the rank table they were made for.
_KEPT: dict[type, tuple[int, Encoder | Decoder]] = {}


def _kept(kind: type, ranks: Broadcast) -> Encoder | Decoder:
    key = hash((len(ranks.value), tuple(list(ranks.value.items())[-50:])))
    if _KEPT.get(kind, (None,))[0] != key:
        _KEPT[kind] = key, kind(ranks.value)
    return _KEPT[kind][1]


def byte_bpe(spark: SparkSession, rank_file: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions (encode, decode) for the vocabulary of a rank file.

    encode turns a string into array<int>, the ids a byte-level BPE tokenizer
    with these ranks gives without special tokens; null and empty texts give an
    empty array. decode turns array<int> back into a string; null gives an
    empty string, and unknown ids and broken UTF-8 give U+FFFD. The rank table
    is a fixed-size vocabulary and is broadcast.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _kept(Encoder, ranks)
        encoded = [encoder.encode(text.as_py() or "") for text in texts]
        ends = np.cumsum([0, *map(len, encoded)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))

    @F.arrow_udf("string")
    def decode_arrays(ids: pa.Array) -> pa.Array:
        decoder = _kept(Decoder, ranks)
        return pa.array([decoder.decode(row.values.to_pylist()) for row in ids], pa.string())

    def decode(ids: Column) -> Column:
        # The expression between the two functions also keeps Spark from chaining them, which would encode twice.
        return decode_arrays(F.coalesce(ids, F.array().cast("array<int>")))

    return encode, decode
