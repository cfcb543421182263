"""Join documents whose word shingles have a Jaccard similarity of 0.75 or more.

The shingles of all documents have one order, by how frequent they seem. Two similar documents
then share one of the first few shingles of that order. With n more shingles in its prefix, a
document shares at least n more with a similar one, so others that share fewer need no
comparison. Each document's prefix has the length for which the rows at which it meets others
and the comparisons that these lead to are estimated to cost least.

Equal sets are handled once. In groups of near copies every member is first compared with
one leader of the group, large groups go on with further leaders for a few turns, and only
what is still apart after that is compared pair by pair. So a group costs rows in proportion to its size, and
no link between different texts is lost.

Words are runs of characters other than ASCII white space, with A-Z in lower case. Defined
cases: a document with fewer than five words has its whole sequence as its one shingle; one
without words, or with a null text, has none and is linked with nothing. Shingles and sets
are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asterion.llm.blocks import mix, row_shingles, span_hashes, text_blocks, words_of
from asterion.llm.components import components
from asterion.session import materialize

SHINGLE_WORDS = 5
#: Similar means 100 * common >= PERCENT * union.
PERCENT = 75
#: Shingles are counted in this many cells; four bytes each, whatever the corpus.
CELLS = 1 << 20
#: What it costs to compare two documents, in rows of a meeting point: most are ruled out by their outlines.
COMPARISON = 1.0
#: Where this many sets meet, leaders are drawn for further turns, and so many for each set.
CROWD = 64
TURNS = 3
LEADERS = 8
#: At most so many rows are broadcast to choose the texts that a comparison needs.
TEXT_CELLS = 1 << 17


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as ascending 64-bit hashes."""
    for block in text_blocks(texts):
        words = words_of(block)
        yield from row_shingles(span_hashes(block.data, words.starts, words.ends, fold_case=True), words.bounds, SHINGLE_WORDS)


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64))


def _described(docs: DataFrame) -> DataFrame:
    """Per document the size and the id of its shingle set; documents with equal sets share the id."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _set_id(s) if len(s) else None) for s in shingle_sets(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()),
                                   pa.array([s for _, s in found], pa.int64())], ["doc_id", "n_shingles", "set_id"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(described, f"doc_id {kind}, n_shingles bigint, set_id bigint")


def _cell(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(CELLS - 1)).astype(np.int64)


def frequencies(docs: DataFrame) -> np.ndarray:
    """For each cell of shingles how far its count lies above the median one; below zero for half of them.

    Counts cover all documents. A cell holds many shingles, and its count differs from the
    median by about the square root of that by chance, so a shingle that is more frequent than
    this root comes late in nearly every document. The square of this root grows like the corpus,
    and so do the pairs that a less frequent shingle leads to.
    Counts only set the order of shingles and the length of prefixes; whether two documents are
    linked does not depend on them.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            for block_sets in _gathered(shingle_sets(batch.column("text"))):
                counts += np.bincount(_cell(block_sets), minlength=CELLS)
        yield pa.record_batch([pa.array([counts.astype(np.uint32).tobytes()], pa.binary())], ["counts"])

    parts = docs.select("text").mapInArrow(counted, "counts binary").rdd.map(
        lambda row: np.frombuffer(row[0], np.uint32).astype(np.int64))
    counts = parts.treeReduce(np.add, depth=3) if parts.getNumPartitions() else np.zeros(CELLS, np.int64)
    return np.clip(counts - int(np.median(counts)), -(1 << 31), (1 << 31) - 1).astype(np.int32)


def _gathered(sets: Iterator[np.ndarray], at_least: int = 1 << 20) -> Iterator[np.ndarray]:
    held, size = [], 0
    for shingles in sets:
        held.append(shingles)
        size += len(shingles)
        if size >= at_least:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


def prefix(shingles: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int]:
    """The shingles to meet others by, in order, and how many of them must be shared.

    The shortest prefix needs one shared shingle, and each further shingle one more. If the
    shingles of a prefix stand in m places elsewhere, no more than m / n documents share n.
    """
    size = len(shingles)
    least_common = -(-PERCENT * size // 100)
    elsewhere = counts[_cell(shingles)]
    order = np.argsort(elsewhere, kind="stable")
    shortest = size - least_common + 1
    met = np.cumsum(np.maximum(elsewhere[order], 0), dtype=np.int64)[shortest - 1 :]
    shared = np.arange(1, least_common + 1)
    needed = int(np.argmin(shared + met * (1 + COMPARISON / shared))) + 1
    return shingles[order[: shortest + needed - 1]], needed


def _meeting_points(docs: DataFrame, counts) -> DataFrame:
    """The prefix shingles that at least two different sets have, each with those sets.

    `after` is how many of the set's shingles come later in the order.
    """

    def emitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, owners, after = [], [], []
            for shingles in shingle_sets(batch.column("text")):
                if len(shingles):
                    tokens.append(prefix(shingles, counts.value)[0].astype(np.int64))
                    owners.append(np.full(len(tokens[-1]), _set_id(shingles), np.int64))
                    after.append(len(shingles) - 1 - np.arange(len(tokens[-1]), dtype=np.int32))
            if tokens:
                yield pa.record_batch([pa.array(np.concatenate(column)) for column in (tokens, owners, after)],
                                      ["token", "set_id", "after"])

    rows = docs.select("text").mapInArrow(emitted, "token bigint, set_id bigint, after int")
    same = Window.partitionBy("token")
    met = rows.withColumns({"low": F.min("set_id").over(same), "high": F.max("set_id").over(same)})
    return met.filter("low < high").select("token", "set_id", "after").distinct()


def outline(shingles: np.ndarray) -> bytes:
    """One bit for each of two to four cells per shingle, 64 at least: whether its number of shingles is odd."""
    cells = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def most_common(one: bytes, other: bytes, sizes: int) -> int:
    """No two sets with these outlines, and so many shingles in all, have more than this in common."""
    short, long = sorted((one, other), key=len)
    while len(long) > len(short):
        half = len(long) // 2
        long = (int.from_bytes(long[:half]) ^ int.from_bytes(long[half:])).to_bytes(half)
    return (sizes - (int.from_bytes(short) ^ int.from_bytes(long)).bit_count()) // 2


def _about(docs: DataFrame, counts) -> DataFrame:
    """Per set its size, what `prefix` says of it, and its text; `docs` holds one document of each set."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, own, outlines = [], [], []
            for set_id, shingles in zip(batch.column("set_id").to_pylist(), shingle_sets(batch.column("text")), strict=True):
                own.append(len(shingles) > 0 and _set_id(shingles) == set_id)  # not so for other rows with the same id
                if own[-1]:
                    _, needed = prefix(shingles, counts.value)
                    rows.append((len(shingles), needed))
                    outlines.append(outline(shingles))
            kept = batch.filter(pa.array(own, pa.bool_()))
            columns = np.array(rows, np.int64).reshape(-1, 2)
            yield pa.record_batch([kept.column("set_id"), kept.column("text"), *(pa.array(column) for column in columns.T),
                                   pa.array(outlines, pa.binary())], ["set_id", "text", "size", "needed", "outline"])

    return docs.select("set_id", "text").mapInArrow(
        described, "set_id bigint, text string, size bigint, needed bigint, outline binary")


def _open(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs without those that, by their outlines, have too little in common to be similar."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [(100 + PERCENT) * most_common(one, other, sizes) >= PERCENT * sizes for one, other, sizes in zip(
                *(batch.column(name).to_pylist() for name in ("one", "other", "sizes")), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("set_id").alias("a"), F.col("outline").alias("one"), F.col("size").alias("one_size"))
    other = sets.select(F.col("set_id").alias("b"), F.col("outline").alias("other"), F.col("size").alias("other_size"))
    both = pairs.select("a", "b").join(one, "a").join(other, "b")
    return both.select("a", "b", "one", "other", (F.col("one_size") + F.col("other_size")).alias("sizes")) \
        .mapInArrow(compared, "a bigint, b bigint")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs of sets (a, b) whose shingles are similar, compared exactly.

    Texts travel rather than shingles, which take twice the room, and only those of pairs
    whose outlines leave it open. Cells of ids choose them before they are shuffled.
    """
    pairs = materialize(_open(pairs, sets), "open-pairs")
    cell = F.pmod(F.xxhash64("set_id"), F.lit(TEXT_CELLS))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).select(cell.alias("cell")).distinct()
    sets = sets.withColumn("cell", cell).join(F.broadcast(wanted), "cell", "left_semi")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch.column("one")), shingle_sets(batch.column("other")), strict=True):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= PERCENT * (len(x) + len(y) - common))
            yield pa.record_batch([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = sets.select(F.col("set_id").alias("a"), F.col("text").alias("one"))
    other = sets.select(F.col("set_id").alias("b"), F.col("text").alias("other"))
    return pairs.select("a", "b").join(one, "a").join(other, "b").select("a", "b", "one", "other") \
        .mapInArrow(compared, "a bigint, b bigint")


def _apart(members: DataFrame) -> DataFrame:
    """Rows of the meeting points where sets of more than one group still meet."""
    same = Window.partitionBy("token")
    return members.withColumns({"low": F.min("component").over(same), "high": F.max("component").over(same)}) \
        .filter("low < high").drop("low", "high")


def _can_be_similar(common: Column, sizes: Column) -> Column:
    """Whether sets with so many shingles in all are similar if that many are common."""
    return (100 + PERCENT) * common >= PERCENT * sizes


def _in_time(one: str, other: str) -> Column:
    """Whether a meeting point is one of the first that two sets have in common, if they are similar.

    Up to the last of as many as they need, they can share no more than that and than the
    points at which either meets anyone; after it, no more than the shorter rest.
    """
    so_far = F.least(f"{one}met", f"{other}met", f"{one}needed", f"{other}needed")
    return _can_be_similar(so_far + F.least(f"{one}after", f"{other}after"), F.col(f"{one}size") + F.col(f"{other}size"))


def _seen_together(one: str, other: str) -> list[Column]:
    """What the meeting points of a pair tell of it: see `_possible`."""
    return [F.count("*").alias("shared"), F.min(F.least(f"{one}after", f"{other}after")).alias("left"),
            F.max(F.col(f"{one}size") + F.col(f"{other}size")).alias("sizes"),
            F.min(F.least(f"{one}needed", f"{other}needed")).alias("needed")]


def _possible() -> Column:
    """Whether a pair shares as many prefix shingles as it needs, and can be similar with what is left after them."""
    return (F.col("shared") >= F.col("needed")) & _can_be_similar(F.col("shared") + F.col("left"), F.col("sizes"))


def _with_first_leaders(members: DataFrame) -> DataFrame:
    """At most one pair for each set: with the leader that it meets most often.

    A meeting point is led by the set for which it stands earliest in the order: that set has
    the fewest shingles of its own, so in a group of near copies it is the least edited one.
    """
    priority = F.struct((F.col("size") - F.col("after")).alias("priority"), "set_id", "component", "size", "needed", "met", "after")
    led = members.withColumn("leader", F.min(priority).over(Window.partitionBy("token")))
    met = led.filter((F.col("leader.component") != F.col("component")) & _in_time("", "leader."))
    often = met.groupBy(F.col("set_id").alias("a"), F.col("leader.set_id").alias("b")).agg(*_seen_together("", "leader."))
    return often.filter(_possible()).groupBy("a").agg(F.max_by("b", F.struct("shared", "b")).alias("b"))


def _with_chance_leaders(members: DataFrame, turn: int) -> DataFrame:
    """At most `LEADERS` pairs for each set, with leaders of other groups that each turn draws anew for each meeting point."""
    priority = F.struct(F.xxhash64(F.lit(turn), "token", "set_id").alias("priority"), "set_id", "component", "size", "needed", "met", "after")
    led = members.withColumn("leader", F.min(priority).over(Window.partitionBy("token")))
    met = led.filter((F.col("leader.component") != F.col("component")) & _in_time("", "leader."))
    pairs = met.select(F.col("set_id").alias("a"), F.col("leader.set_id").alias("b")).distinct()
    some = F.row_number().over(Window.partitionBy("a").orderBy(F.xxhash64(F.lit(turn), "b")))
    return pairs.withColumn("place", some).filter(F.col("place") <= LEADERS).select("a", "b")


def _every_pair(members: DataFrame) -> DataFrame:
    """All pairs of sets from different groups that can still be similar, from what their prefixes share.

    At each meeting point the largest group's members are paired only with the others, not
    with each other.
    """
    main = F.max(F.struct("group_size", "component")).over(Window.partitionBy("token"))["component"]
    rows = members.withColumn("main", main)
    a = rows.filter("component != main").select("token", *(F.col(c).alias(f"a_{c}") for c in rows.columns if c != "token"))
    b = rows.select("token", *(F.col(c).alias(f"b_{c}") for c in rows.columns if c != "token"))
    once = (F.col("b_component") == F.col("b_main")) | (F.col("a_set_id") < F.col("b_set_id"))
    met = a.join(b, (a["token"] == b["token"]) & (F.col("a_component") != F.col("b_component")) & once
                 & _in_time("a_", "b_"))
    first, second = F.least("a_set_id", "b_set_id"), F.greatest("a_set_id", "b_set_id")
    shared = met.groupBy(first.alias("a"), second.alias("b")).agg(*_seen_together("a_", "b_"))
    return shared.filter(_possible()).select("a", "b")


def _merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The groups (set_id, component) after joining those that the links connect."""
    links = materialize(links, "links")
    if links.isEmpty():
        return labels
    a, b = labels.toDF("a", "of_a"), labels.toDF("b", "of_b")
    between = links.join(a, "a").join(b, "b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
    merged = components(between.filter("a != b")).toDF("component", "merged")
    return materialize(labels.join(merged, "component", "left").select(
        "set_id", F.coalesce("merged", "component").alias("component")), "labels")


def _relabelled(members: DataFrame, labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("component").agg(F.count("*").alias("group_size"))
    return members.drop("component", "group_size").join(labels.join(sizes, "component"), "set_id")


def groups(docs: DataFrame) -> DataFrame:
    """Per document its number of shingles, and the smallest id that it reaches by links, itself included."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    described = materialize(_described(docs), "shingle-sets")
    counts = spark.sparkContext.broadcast(frequencies(docs))
    points = materialize(_meeting_points(docs, counts), "meeting-points")
    holders = described.join(points.select("set_id").distinct(), "set_id", "left_semi") \
        .groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    sets = materialize(_about(docs.join(holders, "doc_id"), counts), "sets")
    about = sets.drop("text", "outline").distinct()
    labels = about.select("set_id", F.col("set_id").alias("component"))
    in_order = Window.partitionBy("set_id").orderBy(F.desc("after"))
    apart = points.join(about, "set_id").withColumns({
        "met": F.row_number().over(in_order), "component": F.col("set_id"), "group_size": F.lit(1)})
    labels = _merged(labels, _linked(_with_first_leaders(apart), sets))
    in_crowd = F.count("*").over(Window.partitionBy("token")) >= CROWD
    crowd = materialize(apart.withColumn("in_crowd", in_crowd).filter("in_crowd").drop("in_crowd"), "crowd")
    for turn in range(TURNS):
        still = _apart(_relabelled(crowd, labels))
        pairs = materialize(_with_chance_leaders(still, turn), "leaders")
        if pairs.isEmpty():
            break
        labels = _merged(labels, _linked(pairs, sets))
    labels = _merged(labels, _linked(_every_pair(_apart(_relabelled(apart, labels))), sets))
    known = described.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = known.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return known.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without all but the one of smallest id of each group, with their own columns.

    Rows that repeat an id are all kept or all left out.
    """
    kept = groups(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id"))
    packed = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc"))
    return packed.join(kept, F.col("doc.doc_id").eqNullSafe(F.col("kept_id")), "left_semi").select("doc.*")
