"""Find near duplicates among embeddings through a flat graph with robustly pruned neighbours.

Vectors are compared within a label only, by cosine similarity.

1. Equal vectors count as one point with copies. Labels with many points are cut into shards
   around centres that stand well apart, so that a crowd of near copies has one centre at
   most; each point belongs to the shards of its nearest two centres. Shards that are still
   too large are cut again.
2. In each shard a point's nearest neighbours are pruned: one goes if a kept one stands much
   nearer to it than the point does. Lists of the same point from several shards are united.
3. Each shard then gets the neighbours of its points from other shards too. Its points are
   searched for: greedily from the medoid, and from their own place in the graph, and from
   there on through every neighbour in range, until no new one is in range.
4. Pairs are verified in double precision, so no link is wrong. An audit compares a sample
   with all vectors; if too many of its links are missing, the search is repeated with larger
   shards. Only crowds of more near copies than the largest shard holds stay cut.

Links inside a shard are counted there and never written out; only links between shards, and
for each point one link that ties it to its group, become rows.

Defined cases: a vector that is null, empty or zero, or holds null or non-finite components, and one
without label, links with nothing; nor do vectors of different lengths. Rows that repeat an
id count as vectors of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asterion.llm.components import components
from asterion.operators.ranking import top_k_per_group
from asterion.operators.rows import hashed_sample
from asterion.session import materialize

SIMILAR = 0.98
#: Similarities in single precision may be off by less than this.
SLACK = 1e-5
#: Each point belongs to so many shards. They hold at most so many points; the next size is for crowds that the first cuts too often.
OVERLAP = 2
SHARDS = (4096, 16384, 65536)
#: Rows of a shard are compared with all its others in blocks of so many.
BLOCK = 512
#: Centres are chosen among so many points of what is to be cut, drawn by hash, and are no more similar than this.
DRAWN = 256
CENTRES_APART = 0.9
#: Neighbours looked at and kept for each point, and by how much nearer a kept one must be to take another's place.
NEAREST = 64
DEGREE = 32
NEARER = 1.2
#: The audit compares so many points with all others, and the search is repeated with larger shards below this recall.
AUDITED = 256
RECALL = 0.95


def _unit(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of length one, in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _points(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each row's id and the key of its vector, null if it can't link; and the distinct vectors, with the smallest id and number of their rows."""
    usable = F.col("label").isNotNull() & (F.size("embedding") > 0) & F.exists("embedding", lambda x: x != 0) \
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    key = F.struct(F.xxhash64("label", "embedding").alias("one"), F.xxhash64(F.lit(1), "label", "embedding").alias("two"))
    keyed = vectors.select("vec_id", "label", "embedding", F.when(F.coalesce(usable, F.lit(False)), key).alias("key"))
    points = keyed.filter("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("vector"),
        F.xxhash64(F.first("label"), F.size(F.first("embedding"))).alias("part"))
    return keyed.select("vec_id", "key"), materialize(points, "points")


def _centres(drawn: pd.DataFrame) -> pd.DataFrame:
    """As many of the drawn points of a part as wanted; if crowds are to stay whole, first those well apart from each other."""
    rows, wanted, whole = _unit(drawn["vector"]), int(drawn["centres"].iloc[0]), bool(drawn["whole"].iloc[0])
    kept, others = [0], []
    for row in range(1, len(rows)):
        (kept if not whole or (rows[kept] @ rows[row]).max() < CENTRES_APART else others).append(row)
    return drawn.iloc[(kept + others)[:wanted]][["part", "id", "vector"]]


def _nearest_centres(overlap: int):
    def assigned(points: pd.DataFrame, centres: pd.DataFrame) -> pd.DataFrame:
        if not len(points):
            return pd.DataFrame({"part": [], "id": [], "vector": [], "home": []})
        near = np.argsort(-(_unit(points["vector"]) @ _unit(centres["vector"]).T), axis=1, kind="stable")[:, :overlap]
        names = centres["id"].to_numpy()
        return pd.concat([pd.DataFrame({"part": names[near[:, place]], "id": points["id"].to_numpy(), "vector": points["vector"].to_numpy(),
                                        "home": points["home"].to_numpy() & (place == 0)}) for place in range(near.shape[1])])

    return assigned


def shards(points: DataFrame, most: int) -> DataFrame:
    """The points of every shard (part, id, vector), `most` at most; `home` is true in one shard of each point."""
    kind = points.schema["vector"].dataType.simpleString()
    waiting, done, overlap = points.select("part", "id", "vector", F.lit(True).alias("home")), None, OVERLAP
    while True:
        # Each large part is dealt out to as many tasks as its size needs, and its centres go to all of them.
        large = materialize(waiting.groupBy("part").agg(F.count("*").alias("size")).filter(F.col("size") > most).select(
            "part", F.ceil(F.col("size") / most).alias("tasks"),
            F.least(F.lit(DRAWN), F.ceil(4 * F.col("size") / most)).alias("centres"),
            # What is still a little too large after the first cut is a crowd.
            (F.lit(overlap > 1) | (F.col("size") > 4 * most)).alias("whole")), "large-parts")
        small = waiting.join(large, "part", "left_anti")
        done = small if done is None else done.unionByName(small)
        if large.isEmpty():
            return done
        cut = waiting.join(large, "part")
        drawn = top_k_per_group(cut, ["part"], DRAWN, [F.xxhash64("id"), F.col("id")])
        centres = drawn.select("part", "id", "vector", "centres", "whole").groupBy("part").applyInPandas(_centres, f"part bigint, id bigint, vector {kind}")
        dealt = cut.withColumn("task", F.pmod(F.xxhash64("id"), "tasks"))
        everywhere = centres.join(large, "part").withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)))
        assigned = dealt.select("part", "task", "id", "vector", "home").groupBy("part", "task").cogroup(
            everywhere.select("part", "task", "id", "vector").groupBy("part", "task")).applyInPandas(
            _nearest_centres(overlap), f"part bigint, id bigint, vector {kind}, home boolean")
        # Points stay together with others of their part only, whatever centres other parts have.
        waiting, overlap = materialize(assigned.withColumn("part", F.xxhash64(F.lit("shard"), "part")), "shards"), 1


def pruned_neighbours(rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of rows with their neighbours, nearest first, and which of them to keep."""
    rows = rows.astype(np.float32)
    size = min(NEAREST, len(rows) - 1)
    for start in range(0, len(rows), BLOCK):
        own = np.arange(start, min(start + BLOCK, len(rows)))
        similar = rows[own] @ rows.T
        similar[own - start, own] = -2
        near = np.argpartition(-similar, max(size - 1, 0), axis=1)[:, :size]
        similar = np.take_along_axis(similar, near, 1)
        order = np.argsort(-similar, axis=1, kind="stable")
        near, far = np.take_along_axis(near, order, 1), np.sqrt(np.maximum(2 - 2 * np.take_along_axis(similar, order, 1), 0))
        between = np.sqrt(np.maximum(2 - 2 * rows[near] @ rows[near].transpose(0, 2, 1), 0))
        left, kept = np.ones(near.shape, bool), np.zeros(near.shape, bool)
        for place in range(size):
            kept[:, place] = left[:, place] & (kept.sum(axis=1) < DEGREE)
            left &= ~kept[:, place, None] | (NEARER * between[:, place] > far)
        yield near, kept


def _neighbour_lists(shard: pd.DataFrame) -> pd.DataFrame:
    ids = shard["id"].to_numpy()
    kept = [ids[row[keep]] for block in pruned_neighbours(_unit(shard["vector"])) for row, keep in zip(*block, strict=True)]
    return pd.DataFrame({"id": ids, "neighbours": kept})


def reached(rows: np.ndarray, lists: np.ndarray, queries: np.ndarray, medoid: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (query, row) in range that a search of the graph finds; lists[i] holds the neighbours of row i, padded with i."""
    wanted, at = rows[queries], np.full(len(queries), medoid)
    best = wanted @ rows[medoid]
    moving = np.arange(len(queries))
    while len(moving):  # greedily towards each query
        options = lists[at[moving]]
        near = np.einsum("qnd,qd->qn", rows[options], wanted[moving])
        place = near.argmax(axis=1)
        better = near[np.arange(len(moving)), place] > best[moving] + SLACK
        moving, place, near, options = moving[better], place[better], near[better], options[better]
        at[moving], best[moving] = options[np.arange(len(moving)), place], near[np.arange(len(moving)), place]
    seen = np.zeros((len(queries), len(rows)), bool)
    query, row = np.tile(np.arange(len(queries)), 2), np.concatenate((at, queries))
    found = []
    while len(query):  # and on through everything in range
        fresh = np.unique(query * len(rows) + row)
        query, row = np.divmod(fresh[~seen.reshape(-1)[fresh]], len(rows))
        seen[query, row] = True
        near = np.concatenate([np.einsum("pd,pd->p", rows[row[i : i + 65536]], wanted[query[i : i + 65536]]) for i in range(0, len(row), 65536)] or [best[:0]])
        inside = near >= SIMILAR - SLACK
        query, row = query[inside], row[inside]
        found.append((query, row))
        query, row = np.repeat(query, lists.shape[1]), lists[row].reshape(-1)
        unseen = ~seen[query, row]
        query, row = query[unseen], row[unseen]
    return queries[np.concatenate([q for q, _ in found])], np.concatenate([r for _, r in found])


def _joined(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each of `size` nodes the smallest node that the links connect it with."""
    labels = np.arange(size)
    while True:
        lower = labels.copy()
        np.minimum.at(lower, one, labels[other])
        np.minimum.at(lower, other, labels[one])
        lower = lower[lower]
        if np.array_equal(lower, labels):
            return labels
        labels = lower


def _linked(shard: pd.DataFrame) -> pd.DataFrame:
    """What the search of a shard finds.

    Rows without `b` say how many vectors a point of the shard is linked with inside it; those
    with `copies` are links to points of other shards, and the others tie points to their group.
    """
    shard = shard.sort_values("id", ignore_index=True)
    ids, home, copies = (shard[name].to_numpy() for name in ("id", "home", "copies"))
    exact = _unit(shard["vector"])
    rows = exact.astype(np.float32)
    owner = np.repeat(np.arange(len(ids)), shard["neighbours"].map(len).to_numpy())
    named = np.concatenate([np.zeros(0, np.int64), *shard["neighbours"]]).astype(np.int64)
    place = np.minimum(np.searchsorted(ids, named), len(ids) - 1)
    here = ids[place] == named
    owner, place = owner[here], place[here]
    degrees = np.bincount(owner, minlength=len(ids))
    lists = np.repeat(np.arange(len(ids))[:, None], max(int(degrees.max()), 1), axis=1)
    lists[owner, np.arange(len(owner)) - np.repeat(np.cumsum(degrees) - degrees, degrees)] = place
    queries = np.flatnonzero(home)
    medoid = int((rows @ rows[queries].mean(axis=0)).argmax())
    pairs = np.zeros(0, np.int64)
    for start in range(0, len(queries), 256):
        one, other = reached(rows, lists, queries[start : start + 256], medoid)
        one, other = one[one != other], other[one != other]
        true = np.concatenate([np.einsum("pd,pd->p", exact[one[i : i + 65536]], exact[other[i : i + 65536]]) >= SIMILAR
                               for i in range(0, len(one), 65536)] or [np.zeros(0, bool)])
        pairs = np.concatenate((pairs, np.minimum(one, other)[true] * len(ids) + np.maximum(one, other)[true]))
    one, other = np.divmod(np.unique(pairs), len(ids))
    inside = home[one] & home[other]
    linked = np.bincount(one[inside], copies[other[inside]], len(ids)) + np.bincount(other[inside], copies[one[inside]], len(ids))
    groups = _joined(len(ids), one, other)
    tied = np.flatnonzero(groups != np.arange(len(ids)))
    a, b = np.concatenate((one[~inside], other[~inside])), np.concatenate((other[~inside], one[~inside]))
    counted = queries[linked[queries] > 0]
    return pd.concat([pd.DataFrame({"a": ids[counted], "b": None, "copies": linked[counted].astype(np.int64)}),
                      pd.DataFrame({"a": ids[tied], "b": ids[groups[tied]], "copies": None}),
                      pd.DataFrame({"a": ids[a], "b": ids[b], "copies": copies[b]})]).astype({"a": "int64", "b": "Int64", "copies": "Int64"})


def search(points: DataFrame, most: int) -> DataFrame:
    """What `_linked` says of every shard, if shards hold `most` points at most."""
    sharded = materialize(shards(points, most), "sharded-points")
    lists = sharded.groupBy("part").applyInPandas(_neighbour_lists, "id bigint, neighbours array<bigint>")
    graph = materialize(lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")), "graph")
    homes = sharded.filter("home").select("part", "id", "home")
    beside = homes.join(graph, "id").select("part", F.explode("neighbours").alias("id"), F.lit(False).alias("home"))
    nodes = homes.union(beside).groupBy("part", "id").agg(F.max("home").alias("home"))
    full = nodes.join(graph, "id").join(points.select("id", "vector", "copies"), "id")
    return materialize(full.groupBy("part").applyInPandas(_linked, "a bigint, b bigint, copies bigint"), "vector-links")


def links_of(found: DataFrame) -> DataFrame:
    """Per point that is linked with others, with how many vectors, besides its own copies."""
    inside = found.filter("b is null").select("a", "copies")
    between = found.filter("b is not null and copies is not null").distinct().select("a", "copies")
    return inside.union(between).groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("links"))


def audit(points: DataFrame) -> DataFrame:
    """For a sample of the points, with how many vectors each is linked, from a comparison with all of them."""
    drawn = hashed_sample(points, ["id"], AUDITED).select("id", "part", "vector").toPandas()
    by_part = {part: (own["id"].to_numpy(), _unit(own["vector"])) for part, own in drawn.groupby("part")}

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            for part, own in rows.groupby("part"):
                if part in by_part:
                    ids, wanted = by_part[part]
                    near = (wanted @ _unit(own["vector"]).T >= SIMILAR) & (ids[:, None] != own["id"].to_numpy())
                    yield pa.record_batch([pa.array(ids), pa.array(near @ own["copies"].to_numpy())], ["id", "links"])

    return points.select("id", "part", "copies", "vector").mapInArrow(compared, "id bigint, links bigint") \
        .groupBy("id").agg(F.sum("links").alias("true_links"))


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """Per vector (vec_id, embedding, label) the others that it is linked with, its group, and whether it is kept.

    `component_id` is the smallest id that links reach. `audited_links` is the true number of
    links where the audit has counted them, else null.
    """
    keyed, points = _points(vectors.select(F.col("vec_id").cast("long"), "embedding", "label"))
    audited = materialize(audit(points), "audit")
    for most in SHARDS:
        found = search(points, most)
        links = materialize(links_of(found), "link-counts")
        known = audited.join(links, "id", "left").agg(
            F.sum("true_links").alias("all"), F.sum(F.least("true_links", F.coalesce("links", F.lit(0)))).alias("found")).first()
        if (known.found or 0) >= RECALL * (known.all or 0):
            break
    groups = components(found.filter("b is not null").select("a", "b")).withColumnRenamed("component", "group")
    about = points.select("key", "id", "copies").join(links, "id", "left").join(groups, "id", "left").join(audited, "id", "left")
    own = F.col("copies") - 1
    return keyed.join(about, "key", "left").select(
        "vec_id", F.coalesce(own + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("group", "id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("group", "id", "vec_id")).alias("kept"), (own + F.col("true_links")).alias("audited_links"))
