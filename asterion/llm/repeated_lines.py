"""Remove runs of lines that stand earlier in the corpus already.

A run is a stretch of whole lines with at least `MIN_WORDS` words. The shortest such stretch
that begins with a line and the shortest that ends with it are windows, and so are any two
neighbouring lines that have as many words each. Texts are winnowed: the line with the
smallest hash in a window, the last of equal ones, is a fingerprint. Equal runs have equal
windows, hence the same fingerprints, and no run is without one.

The places of each fingerprint are joined. Where there are several, each is extended both ways
over the windows that it was chosen in, and a window that has an earlier place with the same
lines is deleted, wherever that place is. Every line of a run, and all that stands between two
of its lines, lies in a window inside the run, so the deleted windows make up whole runs,
though parts of a run may repeat different texts. Of each distinct line, the first in the
order of ids always stays.

Lines without words neither count nor match; they go with a run only if they stand inside
it. Windows meet by their content, each with its first place only, so text that stands in a
third of all documents gives rows in proportion to its places.

Defined cases: a null text stays null; a document of which nothing is left keeps its row,
with an empty text. Rows that repeat an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asterion.llm.blocks import Block, mix, run_hashes, span_hashes, text_blocks, words_of
from asterion.llm.text_sql import let
from asterion.session import materialize

MIN_WORDS = 50


def _lines(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash, number of words and place in its text of every line that has words; text i has the lines bounds[i]:bounds[i + 1]."""
    words = words_of(block)
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.unique(np.concatenate((block.offsets[:-1], breaks + 1)))
    ends = np.concatenate((starts[1:], [len(block.data)]))
    ends = np.where(np.isin(ends - 1, breaks) & (ends > starts), ends - 1, ends)
    counts = np.diff(np.searchsorted(words.starts, np.concatenate((starts, [len(block.data)]))))
    used = np.flatnonzero(counts)
    row = np.searchsorted(block.offsets, starts[used], "right") - 1
    places = used - np.searchsorted(starts, block.offsets)[row]
    return span_hashes(block.data, starts[used], ends[used]), counts[used], places, np.searchsorted(row, np.arange(block.rows + 1))


def windows(counts: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, the first line and the line after the last of each window, from the lines' numbers of words."""
    total = np.concatenate(([0], np.cumsum(counts)))
    lines = np.arange(len(counts))
    long = np.flatnonzero((counts[:-1] >= min_words) & (counts[1:] >= min_words))
    starts = np.concatenate((lines, np.searchsorted(total, total[1:] - min_words, "right") - 1, long))
    ends = np.concatenate((np.searchsorted(total, total[:-1] + min_words), lines + 1, long + 2))
    row = np.searchsorted(bounds, np.concatenate((lines, lines, long)), "right") - 1
    inside = (starts >= bounds[row]) & (ends <= bounds[row + 1])
    found = np.unique(np.stack((row[inside], starts[inside], ends[inside])), axis=1)
    return found[0], found[1], found[2]


def smallest_lines(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each window the line with the smallest hash, the last of equal ones."""
    order = np.lexsort((-np.arange(len(hashes)), hashes))
    rank = np.empty(len(hashes) + 1, np.int64)
    rank[order], rank[-1] = np.arange(len(hashes)), len(hashes)
    return order[np.minimum.reduceat(rank, np.stack((starts, ends), axis=1).ravel())[::2]] if len(starts) else starts


def _fingerprints(docs: DataFrame, min_words: int) -> DataFrame:
    """Every fingerprint of every text with its line, and the windows that it was chosen in."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                hashes, counts, places, bounds = _lines(block)
                row, starts, ends = windows(counts, bounds, min_words)
                line = smallest_lines(hashes, starts, ends)
                together = np.argsort(line, kind="stable")
                row, starts, ends, line = row[together], starts[together], ends[together], line[together]
                first = np.flatnonzero(np.diff(line, prepend=-1))
                own = pa.StructArray.from_arrays(
                    [*(pa.array(run_hashes(values, starts, ends).astype(np.int64)) for values in (hashes, mix(~hashes))),
                     pa.array(places[starts], pa.int32()), pa.array(places[ends - 1] + 1, pa.int32())],
                    ["content", "check", "starts", "ends"])
                yield pa.record_batch([batch.column("doc_id").take(pa.array(block.first + row[first])),
                                       pa.array(hashes[line[first]].astype(np.int64)),
                                       pa.ListArray.from_arrays(pa.array(np.append(first, len(line)), pa.int32()), own)],
                                      ["doc_id", "fingerprint", "windows"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        found, "doc_id bigint, fingerprint bigint, windows array<struct<content: bigint, check: bigint, starts: int, ends: int>>")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The windows to delete: document id, first line, and the line after the last, counted from 0."""
    places = materialize(_fingerprints(docs, min_words), "line-fingerprints")
    several = places.groupBy("fingerprint").agg(F.count("*").alias("places")).filter("places > 1")
    extended = materialize(places.join(several, "fingerprint", "left_semi").select("doc_id", F.inline("windows")), "line-windows")
    key = ["content", "check"]  # two independent hashes of the same lines
    firsts = extended.groupBy(*key).agg(
        F.count("*").alias("places"), F.min(F.struct("doc_id", "starts")).alias("first")).filter("places > 1")
    return extended.join(firsts, key).filter(
        ~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("starts") == F.col("first.starts")))).select("doc_id", "starts", "ends")


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with repeated runs deleted from `text`, and their other columns as they are."""
    cuts = repeated_runs(docs, min_words).groupBy(F.col("doc_id").alias("cut_id")).agg(
        F.array_distinct(F.flatten(F.collect_list(F.sequence(F.col("starts"), F.col("ends") - 1)))).alias("cut"))
    packed = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc"))
    joined = packed.join(cuts, F.col("doc.doc_id").cast("long").eqNullSafe(F.col("cut_id")), "left")
    left = let(F.split("doc.text", "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("cut")), lambda at: F.get(lines, at)), "\n"))
    text = F.when(F.col("cut").isNull(), F.col("doc.text")).otherwise(left)
    return joined.select(*((text if name == "text" else F.col(f"doc.`{name}`")).alias(name) for name in docs.columns))
