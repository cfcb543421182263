"""Winnowed fingerprints of documents.

Every run of `GRAM` bytes of a text is hashed, and of every `WINDOW` consecutive hashes the
smallest is kept, the rightmost where several are equal. So any passage of at least
`GRAM + WINDOW - 1` bytes that two texts share gives them a hash in common, and its kept
position tells where the passage stands.

Defined cases: a text with fewer than `WINDOW` runs has one window; a text shorter than
`GRAM` bytes is hashed whole; a null or empty text has an empty fingerprint, and two empty
fingerprints are alike. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asterion.llm.blocks import span_hashes, text_blocks

GRAM = 16
WINDOW = 32


def _window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each run of `window` hashes the place of its smallest, rightmost on ties."""
    values, places, width = hashes, np.arange(len(hashes)), 1
    while width < window:
        step = min(width, window - width)
        later = values[step:] <= values[:-step]
        places = np.where(later, places[step:], places[:-step])
        values = np.where(later, values[step:], values[:-step])
        width += step
    return places


def winnow(texts: pa.Array, gram: int = GRAM, window: int = WINDOW) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the kept hashes (32 bits) and their byte positions, in order of position."""
    for block in text_blocks(texts):
        starts = np.arange(max(0, len(block.data) - gram + 1))
        hashes = span_hashes(block.data, starts, starts + gram) >> np.uint64(32)
        places = _window_minima(hashes, window) if len(hashes) >= window else np.zeros(0, np.int64)
        for start, end in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist(), strict=True):
            runs = end - start - gram + 1
            if runs >= window:
                kept = places[start : start + runs - window + 1]
                kept = kept[np.concatenate(([True], kept[1:] != kept[:-1]))]
                yield hashes[kept].astype(np.uint32), kept - start
            elif runs > 0:
                last = runs - 1 - int(np.argmin(hashes[start : start + runs][::-1]))
                yield hashes[start + last : start + last + 1].astype(np.uint32), np.array([last])
            elif end > start:
                whole = span_hashes(block.data, np.array([start]), np.array([end])) >> np.uint64(32)
                yield whole.astype(np.uint32), np.array([0])
            else:
                yield np.zeros(0, np.uint32), np.zeros(0, np.int64)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Twice the hashes in common over the hashes of both, each counted once; 1 for two empty fingerprints."""
    one, other = np.unique(one), np.unique(other)
    if not len(one) + len(other):
        return 1.0
    return 2 * len(np.intersect1d(one, other, assume_unique=True)) / (len(one) + len(other))


def fingerprints(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Per document its id, and its kept hashes and their byte positions as arrays."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(winnow(batch.column("text"), gram, window))
            yield pa.record_batch([batch.column("doc_id"), pa.array([h.astype(np.int64) for h, _ in found], pa.list_(pa.int64())),
                                   pa.array([p for _, p in found], pa.list_(pa.int64()))], ["doc_id", "hashes", "positions"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(kept, f"doc_id {kind}, hashes array<bigint>, positions array<bigint>")


def with_next_text(docs: DataFrame, slices: int | None = None) -> DataFrame:
    """Each document's id and text, and the text of the next document by descending id.

    After the last document comes the first. Documents are dealt into ranges of ids, each of
    which also gets the first document of the range that follows, so that no task has to
    hold the whole order. Only one id for each range passes through the driver. Rows that
    repeat an id stand next to each other, by text; rows without an id come last.
    """
    slices = slices or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    cuts = np.unique(docs.select(F.percentile_approx(place, [i / slices for i in range(1, slices)])).first()[0] or [])

    @F.pandas_udf("int")
    def slice_of(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, places.to_numpy(), "right"))

    firsts = docs.select(place.alias("place")).groupBy(slice_of("place").alias("slice")).agg(F.max("place").alias("place"))
    tops = sorted(((row["slice"], row["place"]) for row in firsts.collect()), reverse=True)
    borrowed = [(top, tops[i - 1][0]) for i, (_, top) in enumerate(tops)]  # the last slice continues with the first
    lent = docs.sparkSession.createDataFrame(borrowed, "lent long, into int")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), place.alias("place"))
    dealt = texts.withColumn("slice", slice_of("place")).join(F.broadcast(lent), F.col("place") == F.col("lent"), "left")
    stands = F.array(F.struct(F.col("slice").alias("slice"), F.lit(False).alias("borrowed")),
                     F.struct(F.col("into").alias("slice"), F.lit(True).alias("borrowed")))
    rows = dealt.select("doc_id", "text", "place", F.inline(stands)).filter(F.col("slice").isNotNull())
    onwards = Window.partitionBy("slice").orderBy("borrowed", F.desc("place"), "text")
    return rows.withColumn("next_text", F.lead("text").over(onwards)).filter(~F.col("borrowed")) \
        .select("doc_id", "text", "next_text")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How much a document's fingerprint is like that of its edited text and of the next document.

    The edited text has the last third of the characters, rounded down, replaced by as many
    from the start of the next document, or by all that it has.
    """
    changed = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - changed), F.substring("next_text", F.lit(1), changed))
    rows = with_next_text(docs).select("doc_id", F.length("text").cast("long").alias("n_chars"), "text",
                                       edited.alias("edited"), "next_text")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def written(hashes: np.ndarray) -> str:
            return hashes.astype(">u4").tobytes().hex()

        for batch in batches:
            found = []
            for (own, _), (of_edited, _), (of_next, _) in zip(
                    *(winnow(batch.column(name)) for name in ("text", "edited", "next_text")), strict=True):
                found.append((written(own), written(of_edited), likeness(own, of_edited), likeness(own, of_next)))
            own, of_edited, near_edited, near_next = zip(*found, strict=True) if found else ((), (), (), ())
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("n_chars"), batch.column("edited_sha256"), pa.array(own, pa.string()),
                 pa.array(of_edited, pa.string()), pa.array(near_edited, pa.float64()), pa.array(near_next, pa.float64())],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.withColumn("edited_sha256", F.sha2("edited", 256)).mapInArrow(
        compared, f"doc_id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double")
