"""A quality classifier: gradient-boosted trees over statistics of whole documents.

Each document becomes a row of statistics. Trees are grown level by level on histograms of
binned statistics, and all are complete, so a forest is three arrays and a batch of
documents walks down every tree with array lookups. Trees are fitted on a seeded sample of
labelled documents whose size is a parameter; all documents are scored.

Defined cases: a null or empty text has statistics of 0 and gets a score like any other;
with no labelled row to learn from, every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asterion.llm.blocks import Block, row_shingles, span_hashes, text_blocks, words_of
from asterion.operators.rows import hashed_sample
from asterion.session import materialize

TRAINING_DOCUMENTS = 50_000
TREES = 60
DEPTH = 4
BINS = 64
RATE = 0.2
#: Classes of bytes whose shares of a text are statistics.
BYTE_CLASSES = {
    "capitals": range(0x41, 0x5B), "digits": range(0x30, 0x3A), "marks": b".,;:", "shouts": b"!?", "pipes": b"|",
    "symbols": b"#*$%&<>", "brackets": b"()[]{}\"'/\\", "breaks": b"\n", "spaces": b" \t", "non_ascii": range(0xC2, 0xF5),
}


def statistics(block: Block) -> np.ndarray:
    """One row of statistics per text of the block."""
    words = words_of(block)
    lengths, counts = np.diff(block.offsets), np.diff(words.bounds)

    def per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(values, dtype=np.float64)))
        return total[bounds[1:]] - total[bounds[:-1]]

    of_byte = np.zeros(256, np.uint8)
    for place, members in enumerate(BYTE_CLASSES.values(), 1):
        of_byte[list(members)] = place
    classes = of_byte[block.data]
    columns = [per_row(classes == place, block.offsets) / np.maximum(lengths, 1) for place in range(1, len(BYTE_CLASSES) + 1)]
    hashes = span_hashes(block.data, words.starts, words.ends, fold_case=True)
    sizes = (words.ends - words.starts).astype(np.float64)
    mean = per_row(sizes, words.bounds) / np.maximum(counts, 1)
    spread = np.sqrt(np.maximum(per_row(sizes * sizes, words.bounds) / np.maximum(counts, 1) - mean * mean, 0))
    again = np.concatenate(([False], hashes[1:] == hashes[:-1]))[: len(hashes)]
    distinct = np.array([len(found) for found in row_shingles(hashes, words.bounds, 1)])
    runs = np.array([len(found) for found in row_shingles(hashes, words.bounds, 3)])
    columns += [np.log1p(counts), mean, spread, per_row(again, words.bounds) / np.maximum(counts, 1),
                distinct / np.maximum(counts, 1), runs / np.maximum(counts - 2, 1)]
    return np.stack(columns, 1).astype(np.float32)


@dataclass
class Forest:
    """Node i of a tree has children 2i + 1 and 2i + 2; `values` are the leaves' log-odds."""

    features: np.ndarray
    limits: np.ndarray
    values: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        odds, every = np.full(len(rows), self.start), np.arange(len(rows))
        for features, limits, values in zip(self.features, self.limits, self.values, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, features[node]] > limits[node])
            odds += values[node - len(features)]
        return 1 / (1 + np.exp(-odds))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = TREES) -> Forest:
    """Boosting on the logistic loss, with the split that gains most in each node of a level."""
    n, width = rows.shape
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(edge, rows[:, f], "left") for f, edge in enumerate(edges)])
    inner = 2**DEPTH - 1
    forest = Forest(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32), np.zeros((trees, inner + 1)),
                    float(np.log((labels.sum() + 1) / (n - labels.sum() + 1))))
    odds = np.full(n, forest.start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = labels - chance, np.maximum(chance * (1 - chance), 1e-6)
        node = np.zeros(n, np.int64)
        for level in range(DEPTH):
            first, many = 2**level - 1, 2**level
            best, cut = np.full(many, 1e-3), np.full((many, 2), -1)
            for f in range(width):
                cell = (node - first) * BINS + binned[f]
                g = np.bincount(cell, slope, many * BINS).reshape(many, BINS).cumsum(1)
                h = np.bincount(cell, bend, many * BINS).reshape(many, BINS).cumsum(1)
                left, right = g**2 / (h + 1), (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1)
                gain = (left + right - g[:, -1:] ** 2 / (h[:, -1:] + 1))[:, : len(edges[f])]
                top = gain.argmax(1)
                better = gain[np.arange(many), top] > best
                best = np.where(better, gain[np.arange(many), top], best)
                cut[better] = np.stack([np.full(many, f), top], 1)[better]
            for place, (f, b) in enumerate(cut):
                if f >= 0:
                    forest.features[tree, first + place], forest.limits[tree, first + place] = f, edges[f][b]
            node = 2 * node + 1 + (rows[np.arange(n), forest.features[tree][node]] > forest.limits[tree][node])
        leaf = node - inner
        forest.values[tree] = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        odds += forest.values[tree][leaf]
    return forest


def described(docs: DataFrame) -> DataFrame:
    """Per document its id and statistics, written once: training and scoring both read them."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row for block in text_blocks(batch.column("text")) for row in statistics(block)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.list_(pa.float32()))], ["doc_id", "statistics"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return materialize(docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, statistics array<float>"), "statistics")


def learn(described_docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Forest | None:
    """A forest from at most `documents` labelled rows, chosen by a hash of the id. `labels` holds doc_id and quality."""
    labelled = described_docs.join(labels.filter("quality is not null").select("doc_id", "quality"), "doc_id")
    chosen = hashed_sample(labelled, ["doc_id"], documents).select("statistics", "quality").toArrow()
    if not chosen.num_rows:
        return None
    rows = np.stack(chosen["statistics"].to_numpy())
    return fit(rows, chosen["quality"].to_numpy().astype(np.float64))


def score(described_docs: DataFrame, forest: Forest | None) -> DataFrame:
    """Per document its id and the probability of being of good quality."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.stack(batch.column("statistics").to_numpy(zero_copy_only=False))
                found = forest.score(rows) if forest else np.full(len(rows), 0.5)
                yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    kind = described_docs.schema["doc_id"].dataType.simpleString()
    return described_docs.mapInArrow(scored, f"doc_id {kind}, score double")
