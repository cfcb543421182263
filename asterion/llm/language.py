"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's bytes in both directions, gives every position a probability for
each language, and a document gets the mean over its positions. It is trained by
backpropagation through time on a seeded sample of labelled documents whose size is a
parameter; every document is read whole when languages are predicted.

Texts are put in lower case, and what is not a letter becomes one space. Long texts are read
in stretches of `STEPS` bytes, each in its own right.

Defined cases: a text that is null or has no letter is `und` with score 0. With no labelled
row to learn from, every document is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asterion.llm.blocks import text_blocks
from asterion.operators.rows import hashed_sample

HIDDEN = 8
STEPS = 64
TRAINING_DOCUMENTS = 6000
SAMPLE_CHARACTERS = 192
EPOCHS = 6
UNKNOWN = "und"


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.float32(0.5) + np.float32(0.5) * np.tanh(np.float32(0.5) * values)


class ByteTagger:
    """Weights: per direction inputs `e` (256 x 3H) and recurrence `u` (H x 3H); outputs `w` (2H x languages) and `b`."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        sizes = {"e0": (256, 3 * hidden), "e1": (256, 3 * hidden), "u0": (hidden, 3 * hidden), "u1": (hidden, 3 * hidden),
                 "w": (2 * hidden, len(languages)), "b": (1, len(languages))}
        self.weights = {name: draw.normal(0, 0.3, size).astype(np.float32) for name, size in sizes.items()}

    def read(self, steps: np.ndarray, direction: int, keep: list | None = None) -> np.ndarray:
        """States after each byte; `steps` holds one row of bytes per time step."""
        n = self.hidden
        e, u = self.weights[f"e{direction}"], self.weights[f"u{direction}"]
        state = np.zeros((steps.shape[1], n), np.float32)
        states = np.empty((*steps.shape, n), np.float32)
        for t in range(len(steps)) if direction == 0 else range(len(steps) - 1, -1, -1):
            given, recalled = e[steps[t]], state @ u
            gates = _sigmoid(given[:, : 2 * n] + recalled[:, : 2 * n])
            keeps, resets = gates[:, :n], gates[:, n:]
            fresh = np.tanh(given[:, 2 * n :] + resets * recalled[:, 2 * n :])
            if keep is not None:
                keep.append((t, state, keeps, resets, fresh, recalled[:, 2 * n :]))
            state = fresh + keeps * (state - fresh)
            states[t] = state
        return states

    def label(self, states: list[np.ndarray]) -> np.ndarray:
        """Every position's probabilities."""
        w, n = self.weights["w"], self.hidden
        raw = states[0] @ w[:n] + states[1] @ w[n:] + self.weights["b"]
        raw = np.exp(raw - raw.max(-1, keepdims=True))
        return raw / raw.sum(-1, keepdims=True)

    def gradients(self, steps: np.ndarray, used: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time of the mean cross-entropy over the used positions."""
        n, kept = self.hidden, ([], [])
        states = [self.read(steps, d, kept[d]) for d in (0, 1)]
        off = self.label(states)
        off[:, np.arange(len(wanted)), wanted] -= 1
        off *= (used / max(used.sum(), 1))[..., None].astype(np.float32)
        flat = off.reshape(-1, off.shape[-1])
        out = {"w": np.concatenate([s.reshape(-1, n).T @ flat for s in states]), "b": flat.sum(0, keepdims=True)}
        for d in (0, 1):
            u = self.weights[f"u{d}"]
            from_output = off @ self.weights["w"][d * n : (d + 1) * n].T
            by_byte, by_state = np.zeros((256, 3 * n), np.float32), np.zeros_like(u)
            later = np.zeros((steps.shape[1], n), np.float32)
            for t, before, keeps, resets, fresh, recalled in reversed(kept[d]):
                total = later + from_output[t]
                inner = total * (1 - keeps) * (1 - fresh * fresh)
                gates = np.concatenate([total * (before - fresh) * keeps * (1 - keeps),
                                        inner * recalled * resets * (1 - resets)], 1)
                through = np.concatenate([gates, inner * resets], 1)
                later = total * keeps + through @ u.T
                by_state += before.T @ through
                np.add.at(by_byte, steps[t], np.concatenate([gates, inner], 1))
            out |= {f"e{d}": by_byte, f"u{d}": by_state}
        return out

    def train(self, steps: np.ndarray, used: np.ndarray, wanted: np.ndarray, epochs: int, batch: int = 256, seed: int = 7) -> None:
        """Adam over shuffled batches of stretches."""
        draw, turn = np.random.default_rng(seed), 0
        first = {name: np.zeros_like(value) for name, value in self.weights.items()}
        second = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for _ in range(epochs):
            order = draw.permutation(steps.shape[1])
            for start in range(0, len(order), batch):
                some, turn = order[start : start + batch], turn + 1
                for name, slope in self.gradients(steps[:, some], used[:, some], wanted[some]).items():
                    first[name] += 0.1 * (slope - first[name])
                    second[name] += 0.01 * (slope * slope - second[name])
                    step = first[name] / (1 - 0.9**turn) / (np.sqrt(second[name] / (1 - 0.99**turn)) + 1e-8)
                    self.weights[name] -= np.float32(0.01) * step.astype(np.float32)


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of some texts as columns of STEPS rows, which of them are real, and each column's text."""
    lengths = np.diff(offsets)
    counts = -(-lengths // STEPS)
    owner = np.repeat(np.arange(len(lengths)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = (offsets[:-1][owner] + within * STEPS) + np.arange(STEPS)[:, None]
    used = places < offsets[1:][owner]
    return np.where(used, data[np.minimum(places, max(len(data) - 1, 0))], 0x20), used, owner


def letters_only(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\P{L}+", " "))


def learn(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS, epochs: int = EPOCHS) -> ByteTagger | None:
    """A network from at most `documents` rows of (doc_id, text, lang), chosen by a hash of the id.

    Each gives a stretch of `SAMPLE_CHARACTERS` letters from a seeded place in its text.
    """
    text = letters_only(F.col("text"))
    place = F.pmod(F.xxhash64(F.lit("place"), "doc_id"), F.greatest(F.length("letters") - SAMPLE_CHARACTERS, F.lit(1))).cast("int")
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", "text")
    chosen = hashed_sample(usable, ["doc_id"], documents).select("doc_id", "lang", text.alias("letters")) \
        .select("lang", F.substring("letters", place + 1, F.lit(SAMPLE_CHARACTERS)).alias("letters")).collect()
    if not chosen:
        return None
    languages = sorted({row.lang for row in chosen})
    block = next(text_blocks(pa.array([row.letters for row in chosen], pa.string()), 1 << 40))
    steps, used, owner = stretches(block.data, block.offsets)
    network = ByteTagger(languages)
    network.train(steps, used, np.array([languages.index(row.lang) for row in chosen])[owner], epochs)
    return network


def predict(docs: DataFrame, network: ByteTagger | None) -> DataFrame:
    """Per document its id, the likeliest language and that language's mean probability."""

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for block in text_blocks(batch.column("letters"), 1 << 18):
                lengths = np.diff(block.offsets)
                if network is None or not lengths.any():
                    names += [UNKNOWN] * block.rows
                    scores += [0.0] * block.rows
                    continue
                steps, used, owner = stretches(block.data, block.offsets)
                found = network.label([network.read(steps, d) for d in (0, 1)])
                by_column = np.einsum("tnc,tn->nc", found, used.astype(np.float32))
                sums = np.stack([np.bincount(owner, by_column[:, c], block.rows) for c in range(by_column.shape[1])], 1)
                best = sums.argmax(1)
                names += [network.languages[c] if n else UNKNOWN for c, n in zip(best, lengths, strict=True)]
                scores += (sums.max(1) / np.maximum(lengths, 1)).clip(0, 1).tolist()
            yield pa.record_batch([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                  ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", letters_only(F.col("text")).alias("letters")).mapInArrow(
        labelled, f"doc_id {kind}, lang_pred string, score double")
