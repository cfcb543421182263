"""Find stretches of words that repeat themselves, and delete the repeats.

A run is a stretch of consecutive words with smallest period q (words q apart are the same)
that no neighbouring word extends. Runs count from `MIN_REPEATS` times their period and from
`MIN_WORDS` words on. Their periods may be as long as a quarter of the text, so each octave
of periods, from one power of two to the next, is searched at its own scale:

1. A run contains a multiple of its octave's step from which the words stand again one period
   later, for two periods or more. Hashes of two steps of words show such places all at once;
   where two periods of an octave fit the same place, the text there has a shorter period
   still, and neither counts. The rest of the text is done with.
2. Around the places that are left, the document is cut into overlapping tiles whose size
   grows with the octave. Tiles are rows of their own, so those of a very long document go
   to many tasks. In each, the Z-function at a place (how far the words from there agree with
   those one period later), forwards and backwards, gives a fragment of a run.
3. Fragments are shuffled by document and period, and those that overlap by a period or more
   are stitched together.

Words are known by 64-bit hashes. Defined cases: a null text has no words and no runs, and
its collapsed text is empty. Every row is searched on its own, also if ids repeat. A text of
any length is searched whole; the task that reads it holds some dozens of bytes per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asterion.llm.blocks import span_hashes, text_blocks, words_of
from asterion.session import materialize

MIN_WORDS = 6
MIN_REPEATS = 4
#: A tile's inner part has so many words, or steps if that is more; each side has so many steps besides.
TILE_WORDS = 4096
TILE_STEPS = 8
MARGIN_STEPS = 8

_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def places(hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per octave its step, and the texts, places and periods at which two steps of words stand again a period later.

    Text i has the word hashes bounds[i]:bounds[i + 1]; places count from its first word.
    """
    rows, sizes, windows = np.arange(len(bounds) - 1), np.diff(bounds), hashes
    step, power = 1, 0x9E3779B97F4A7C15
    while True:
        long = sizes >= max(MIN_WORDS, MIN_REPEATS * step)
        windows, rows, sizes = windows[np.repeat(long, sizes)], rows[long], sizes[long]
        if not len(rows):
            return
        double = windows * np.uint64(power)
        double[:-step] += windows[step:]
        double ^= double >> np.uint64(29)
        grid = double[: len(double) // step * step].reshape(-1, step)
        index, beyond = np.nonzero(grid[:-1, :1] == grid[1:])
        place, period = index * step, beyond + step
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        row = np.searchsorted(offsets, place, "right") - 1
        inside = place + period + 2 * step <= offsets[row + 1]
        row, place, period = row[inside], place[inside], period[inside]
        _, which, fitting = np.unique(place, return_inverse=True, return_counts=True)
        # From its first place on, a run goes on for `rest` words at least; the last two steps of them must stand again too.
        rest = np.maximum(MIN_WORDS - period, (MIN_REPEATS - 1) * period) - step + 1
        last = np.minimum(place + rest, len(double) - period) - 2 * step
        only = (fitting[which] == 1) & (place + rest + period <= offsets[row + 1]) & (double[last] == double[last + period])
        yield step, rows[row[only]], (place - offsets[row])[only], period[only]
        windows, step, power = double, 2 * step, power * power % (1 << 64)


def tiles(hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Each text's tiles: the text, the tile's first word, places in it with their periods, and its words as numbers."""
    for step, row, place, period in places(hashes, bounds):
        inner, margin = max(TILE_WORDS, TILE_STEPS * step), MARGIN_STEPS * step
        tile = place // inner
        order = np.lexsort((place, period, tile, row))
        row, place, period, tile = row[order], place[order], period[order], tile[order]
        # Of places that follow each other step by step, the first finds what the others would.
        follows = np.zeros(len(row), bool)
        follows[1:] = (np.diff(row) == 0) & (np.diff(tile) == 0) & (np.diff(period) == 0) & (np.diff(place) <= 2 * step)
        row, place, period, tile = row[~follows], place[~follows], period[~follows], tile[~follows]
        cuts = np.flatnonzero(np.diff(row) | np.diff(tile)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(row)], strict=True):
            if start < end:
                text = int(row[start])
                low = max(0, int(tile[start]) * inner - margin)
                high = min(int(bounds[text + 1] - bounds[text]), (int(tile[start]) + 1) * inner + margin)
                words = np.unique(hashes[bounds[text] + low : bounds[text] + high], return_inverse=True)[1]
                yield text, low, place[start:end] - low, period[start:end], words.astype(np.int32)


def _agreeing(one: np.ndarray, other: np.ndarray) -> int:
    """How many of the first values are equal, up to the end of the shorter array."""
    size, start, piece = min(len(one), len(other)), 0, 64
    while start < size:
        differ = np.flatnonzero(one[start : start + piece][: size - start] != other[start : start + piece][: size - start])
        if len(differ):
            return start + int(differ[0])
        start, piece = start + piece, 8 * piece
    return size


def _is_power(root: np.ndarray) -> bool:
    """Whether the sequence is a shorter one repeated."""
    size = rest = len(root)
    prime = 2
    while rest > 1:
        prime = prime if prime * prime <= rest else rest
        if rest % prime == 0:
            part = size // prime
            if np.array_equal(root[part:], root[:-part]):
                return True
            while rest % prime == 0:
                rest //= prime
        prime += 1
    return False


def fragments(words: np.ndarray, places: np.ndarray, periods: np.ndarray) -> set[tuple[int, int, int]]:
    """The start, end and period of what a tile shows of the runs through the given places.

    Stretches that end on both sides inside the tile and are too short to be runs are left out.
    """
    found = set()
    for place, period in zip(places.tolist(), periods.tolist(), strict=True):
        forwards = _agreeing(words[place:], words[place + period :])
        backwards = _agreeing(words[:place][::-1], words[: place + period][::-1])
        start, end = place - backwards, place + period + forwards
        whole = end - start >= max(MIN_WORDS, MIN_REPEATS * period)
        if (whole or start == 0 or end == len(words)) and (start, end, period) not in found and not _is_power(words[place : place + period]):
            found.add((start, end, period))
    return found


def _screened(docs: DataFrame) -> DataFrame:
    """A row for each document, and after it one for each of its tiles, which have `words`."""

    def screened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words = words_of(block)
                found = list(tiles(span_hashes(block.data, words.starts, words.ends), words.bounds))
                own = batch.slice(block.first, block.rows)
                periodic = np.zeros(block.rows, bool)
                periodic[[text for text, *_ in found]] = True
                none = pa.nulls(block.rows, pa.binary())
                yield pa.record_batch([own.column("key"), own.column("doc_id"), own.column("text"), pa.array(periodic),
                                       pa.nulls(block.rows, pa.int64()), none, none, none], names)
                for at in range(0, len(found), 64):
                    text, low, place, period, held = zip(*found[at : at + 64], strict=True)
                    some, empty = own.take(pa.array(text)), len(text)
                    yield pa.record_batch([some.column("key"), some.column("doc_id"), pa.nulls(empty, pa.string()), pa.nulls(empty, pa.bool_()),
                                           pa.array(low, pa.int64()), *(pa.array([v.tobytes() for v in values], pa.binary())
                                                                        for values in (place, period, held))], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["key", "doc_id", "text", "periodic", "low", "places", "periods", "words"]
    return docs.select(F.monotonically_increasing_id().alias("key"), "doc_id", F.col("text").cast("string")).mapInArrow(
        screened, f"key bigint, doc_id {kind}, text string, periodic boolean, low bigint, places binary, periods binary, words binary")


def _solved(found: DataFrame) -> DataFrame:
    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, low, place, period, words in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found = fragments(np.frombuffer(words, np.int32), np.frombuffer(place, np.int64), np.frombuffer(period, np.int64))
                rows += [(key, period, low + start, low + end) for start, end, period in found]
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.record_batch([pa.array(column) for column in columns], ["key", "period", "start", "end"])

    spread = found.select("key", "low", "places", "periods", "words").repartition(F.col("key"), F.col("low"))
    return spread.mapInArrow(solved, "key bigint, period bigint, start bigint, end bigint")


def stitched(parts: DataFrame) -> DataFrame:
    """The runs (key, start, length, period) of which `parts` (key, period, start, end) are fragments."""
    in_order = Window.partitionBy("key", "period").orderBy("start", "end")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > reach - F.col("period"), F.lit(True))
    numbered = parts.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(in_order))
    runs = numbered.groupBy("key", "period", "run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
    return runs.filter(F.col("length") >= F.greatest(F.lit(MIN_WORDS), MIN_REPEATS * F.col("period"))).select(
        "key", "start", "length", "period")


def _squeezed(text: Column) -> Column:
    return F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+", " "), F.lit(" "))


def _without_repeats(found: DataFrame) -> DataFrame:
    """The words of each text, without those that a run has after its first period, joined by single spaces."""

    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = batch.column("runs").to_pylist(), []
            for block in text_blocks(batch.column("text")):
                words = words_of(block)
                for row in range(block.rows):
                    first, last = words.bounds[row], words.bounds[row + 1]
                    inside = np.zeros(last - first + 1, np.int64)
                    for run in runs[block.first + row]:
                        inside[run["start"] + run["period"]] += 1
                        inside[run["start"] + run["length"]] -= 1
                    kept = first + np.flatnonzero(np.cumsum(inside[:-1]) == 0)
                    data = block.data.data
                    texts.append(b" ".join(data[s:e] for s, e in zip(words.starts[kept].tolist(), words.ends[kept].tolist(), strict=True)))
            yield pa.record_batch([batch.column("doc_id"), batch.column("runs"), pa.array(texts, pa.binary()).cast(pa.string())],
                                  ["doc_id", "runs", "collapsed"])

    kind = found.schema["doc_id"].dataType.simpleString()
    return found.select("doc_id", "text", "runs").mapInArrow(shortened, f"doc_id {kind}, runs {_RUNS}, collapsed string")


def collapse(docs: DataFrame) -> DataFrame:
    """Per document its id, its `runs` by start and period, and its text `collapsed` to what they repeat.

    A word goes if any run has it after the run's first period; the others are joined by
    single spaces.
    """
    screened = materialize(_screened(docs), "periodic-tiles")
    runs = stitched(_solved(screened.filter("words is not null"))).groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    none = F.array().cast(_RUNS)
    plain = screened.filter("not periodic").select("doc_id", none.alias("runs"), _squeezed(F.col("text")).alias("collapsed"))
    periodic = screened.filter("periodic").join(runs, "key", "left").select("doc_id", "text", F.coalesce("runs", none).alias("runs"))
    return plain.unionByName(_without_repeats(periodic))


def longest_repeat(runs: Column) -> Column:
    """The run with the most periods in it, compared exactly; of equal ones the first, then the one of shortest period."""
    def order(one: Column, other: Column) -> Column:
        here, there = one["length"] * other["period"], other["length"] * one["period"]
        return (F.when(here != there, F.when(here > there, -1).otherwise(1))
                .when(one["start"] != other["start"], F.when(one["start"] < other["start"], -1).otherwise(1))
                .otherwise(F.signum(one["period"] - other["period"]).cast("int")))

    return F.get(F.array_sort(runs, order), F.lit(0))


def summary(docs: DataFrame) -> DataFrame:
    """Per document how many runs it has, the one that repeats most, and digests of all runs and of the collapsed text."""
    best = collapse(docs).withColumn("best", longest_repeat(F.col("runs")))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
