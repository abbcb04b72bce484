"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a text in blocks, forwards and backwards,
and gives every position language probabilities; their mean over all positions
of the text decides. It is trained in NumPy by backpropagation through time on
a bounded sample with known languages, and a few thousand weights are sent to
the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTER = regex.compile(r"\p{L}")
UNDETERMINED = "und"
HIDDEN, BLOCK, BLOCKS_AT_ONCE = 8, 64, 4096


@dataclass
class Direction:
    """One reading direction: what each byte adds to the gates, and the recurrent weights."""

    byte_in: np.ndarray  # 256 x 3H: update gate, reset gate, candidate
    gates: np.ndarray  # H x 2H
    candidate: np.ndarray  # H x H
    out: np.ndarray  # H x languages

    @classmethod
    def new(cls, rng: np.random.Generator, hidden: int, languages: int) -> "Direction":
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        return cls(draw(256, 3 * hidden, scale=0.3), draw(hidden, 2 * hidden, scale=hidden ** -0.5),
                   draw(hidden, hidden, scale=hidden ** -0.5), draw(hidden, languages, scale=0.3))

    def weights(self) -> list[np.ndarray]:
        return [self.byte_in, self.gates, self.candidate, self.out]

    def step(self, byte: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Gates (update, reset), candidate and next state for one byte of every block."""
        hidden = state.shape[1]
        added = self.byte_in.take(byte, axis=0)
        gate = state @ self.gates
        gate += added[:, :2 * hidden]
        np.negative(gate, out=gate)
        np.exp(gate, out=gate)
        gate += 1
        np.reciprocal(gate, out=gate)
        fresh = (gate[:, hidden:] * state) @ self.candidate
        fresh += added[:, 2 * hidden:]
        np.tanh(fresh, out=fresh)
        following = fresh - state
        following *= gate[:, :hidden]
        following += state
        return gate, fresh, following

    def states(self, data: np.ndarray) -> tuple[list, list, list]:
        """All gates, candidates and states (one more: the first is zero) for data of shape steps x blocks."""
        state = np.zeros((data.shape[1], len(self.candidate)), np.float32)
        gates, fresh, states = [], [], [state]
        for byte in data:
            gate, new, state = self.step(byte, state)
            gates.append(gate)
            fresh.append(new)
            states.append(state)
        return gates, fresh, states

    def gradients(self, data: np.ndarray, error: np.ndarray, gates: list, fresh: list, states: list) -> list[np.ndarray]:
        """Gradients of the weights, given the error of the scores at every position: backpropagation through time."""
        hidden = len(self.candidate)
        found = [np.zeros_like(w) for w in self.weights()]
        back = np.zeros_like(states[0])
        for t in range(len(data) - 1, -1, -1):
            before, update, reset = states[t], gates[t][:, :hidden], gates[t][:, hidden:]
            found[3] += states[t + 1].T @ error[t]
            back = back + error[t] @ self.out.T
            to_fresh = back * update * (1 - fresh[t] ** 2)
            through = to_fresh @ self.candidate.T
            to_gates = np.concatenate([back * (fresh[t] - before) * update * (1 - update),
                                       through * before * reset * (1 - reset)], 1)
            found[2] += (reset * before).T @ to_fresh
            found[1] += before.T @ to_gates
            np.add.at(found[0], data[t], np.concatenate([to_gates, to_fresh], 1))
            back = back * (1 - update) + through * reset + to_gates @ self.gates.T
        return found


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Direction
    backward: Direction
    bias: np.ndarray

    def label_blocks(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Sum of the language probabilities over the positions of each block; data is steps x blocks."""
        state = np.zeros((data.shape[1], HIDDEN), np.float32)
        scores = np.empty((*data.shape, len(self.languages)), np.float32)
        for t, byte in enumerate(data):
            state = self.forward.step(byte, state)[2]
            np.matmul(state, self.forward.out, out=scores[t])
        state, total = np.zeros_like(state), np.zeros(scores.shape[1:], np.float32)
        for t in range(len(data) - 1, -1, -1):
            inside = (t < sizes)[:, None]
            state = self.backward.step(data[t], state)[2] * inside
            total += _softmax(scores[t] + state @ self.backward.out + self.bias) * inside
        return total

    def label(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language of each text and its mean probability."""
        raw = [t.encode() if t and self.languages and LETTER.search(t) else b"" for t in texts]
        counts = np.array([-(-len(r) // BLOCK) for r in raw])
        data = np.frombuffer(b"".join([r.ljust(n * BLOCK, b"\0") for r, n in zip(raw, counts)]), np.uint8).reshape(-1, BLOCK)
        sizes = np.full(len(data), BLOCK)
        lengths = np.array([len(r) for r in raw])
        sizes[np.cumsum(counts)[counts > 0] - 1] = (lengths[counts > 0] - 1) % BLOCK + 1
        sums = [self.label_blocks(np.ascontiguousarray(data[at:at + BLOCKS_AT_ONCE].T), sizes[at:at + BLOCKS_AT_ONCE])
                for at in range(0, len(data), BLOCKS_AT_ONCE)]
        found, at = [], 0
        blocks = np.concatenate(sums) if sums else None
        for n, length in zip(counts, lengths):
            if n:
                share = blocks[at:at + n].sum(0, dtype=np.float64) / length
                found.append((self.languages[int(share.argmax())], float(min(share.max(), 1.0))))
            else:
                found.append((UNDETERMINED, 0.0))
            at += n
        return found


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


def train(samples: list[tuple[str, str]], steps: int = 300, batch: int = 256, seed: int = 7) -> LanguageModel:
    """A model from (text, language) pairs; every batch draws the languages evenly and a random block of each text.

    Without pairs the model knows no language and leaves every text undetermined.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({language for _, language in samples})
    texts = [[t.encode() for t, language in samples if language == name] for name in languages]
    model = LanguageModel(languages, *(Direction.new(rng, HIDDEN, len(languages)) for _ in range(2)), np.zeros(len(languages), np.float32))
    if not languages:
        return model
    weights = [*model.forward.weights(), *model.backward.weights(), model.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        truth = rng.integers(len(languages), size=batch)
        data = np.zeros((batch, BLOCK), np.uint8)
        for row, language in enumerate(truth):
            text = texts[language][rng.integers(len(texts[language]))]
            start = int(rng.integers(max(1, len(text) - BLOCK + 1)))
            part = (text[start:start + BLOCK] * BLOCK)[:BLOCK]  # a shorter text is repeated
            data[row] = np.frombuffer(part, np.uint8)
        data = np.ascontiguousarray(data.T)
        ahead, behind = model.forward.states(data), model.backward.states(data[::-1])
        scores = (np.stack(ahead[2][1:]) @ model.forward.out + np.stack(behind[2][1:])[::-1] @ model.backward.out + model.bias)
        error = _softmax(scores)
        error[:, np.arange(batch), truth] -= 1
        error /= error.shape[0] * batch
        slopes = [*model.forward.gradients(data, error, *ahead), *model.backward.gradients(data[::-1], error[::-1], *behind), error.sum((0, 1))]
        rate = 0.03 * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, slope, m, s in zip(weights, slopes, mean, square):  # Adam
            m += 0.1 * (slope - m)
            s += 0.01 * (slope * slope - s)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return model


def language_samples(documents: DataFrame, text: str = "text", language: str = "lang", per_language: int = 400,
                     characters: int = 500) -> list[tuple[str, str]]:
    """At most `per_language` texts of each language, each cut to `characters` from a place within it.

    Texts are drawn by a hash of their content, so that the sample does not
    depend on how the table is stored and copies count once. Rows without text, letters or language
    are left out.
    """
    rows = documents.where(F.col(text).rlike(r"\p{L}") & F.col(language).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(language).agg(F.count_distinct(F.xxhash64(F.col(text), F.lit(1)))).collect()}
    if not counts:
        return []
    draw = F.pmod(F.xxhash64(F.col(text), F.lit(1)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, 1.5 * per_language / n)]), F.col(language))
    place = F.pmod(F.xxhash64(F.col(text), F.lit(2)), F.greatest(F.length(text) - characters, F.lit(1))).cast("int") + 1
    drawn = (rows.withColumn("draw", draw).where(F.col("draw") < share)
             .select(F.substring(F.col(text), place, F.lit(characters)).alias("part"), F.col(language).alias("language"), "draw").distinct().collect())
    taken: dict[str, int] = {}
    samples = []
    for row in sorted(drawn, key=lambda r: (r.draw, r.part)):
        if taken.setdefault(row.language, 0) < per_language:
            taken[row.language] += 1
            samples.append((row.part, row.language))
    return samples


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct (language, score from 0 to 1) of a text; null texts and texts without a letter are `und` with score 0."""
    @F.arrow_udf("struct<language:string,score:double>")
    def label(texts: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(texts), 256):  # bounds the memory that very long texts take
            found += model.label(texts[at:at + 256].to_pylist())
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                          ["language", "score"])

    return label(text)
