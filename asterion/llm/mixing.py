"""Mix sources to target weights by capped water-filling.

Each source should get its weight's share of all words. No source may be repeated more
than `MAX_EPOCHS` times, so sources whose share is larger are held at that limit and the
excess goes to the others by weight, until none is above its limit. A source is then taken
in whole repetitions plus a seeded part of its documents for the remaining fraction.

Only per-source and per-slice sums are ever gathered: a source that holds most rows is
summed in parts and never sorted as a whole.

Defined cases: documents without words have size 0 and never add to a target; an empty
table gives an empty plan; a null source is a source of its own. Rows that repeat an id
are drawn together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asterion.llm.text_sql import word_count
from asterion.session import materialize

MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)
SEED = 20250301
_SLICE_SHIFT = 52  # 4,096 slices of each source by the upper bits of the draw


def draw(doc_id: Column, seed: int = SEED) -> Column:
    """A document's seeded place in the order in which its source is sampled."""
    return F.xxhash64(F.lit(seed), doc_id)


def sizes(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Each document's id, source, size in words and draw, written once for the sums over it."""
    return materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                   draw(F.col("doc_id"), seed).alias("draw")), "sizes")


def targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per source its size and its target in words.

    Weights repeat over the sources in order of their names, null last. With sources sorted
    by limit over weight, those held at their limit come first, and the level that the rest
    reach is the largest of the levels found by holding the first none, one, two and so on.
    The table has one row per source.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onwards = (filling.rowsBetween(Window.unboundedPreceding, -1),
                       filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    place = (F.row_number().over(by_name) - 1) % len(weights)
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = per_source.withColumns({
        "weight": F.get(F.array(*map(F.lit, weights)), place),
        "cap": F.col("source_size") * max_epochs,
        "total": F.sum("source_size").over(everything),
    })
    held = F.coalesce(F.sum("cap").over(before), F.lit(0))
    levels = weighted.withColumn("level", (F.col("total") - held) / F.sum("weight").over(onwards))
    level = F.max("level").over(everything)
    return levels.select("source", "source_size",
                         F.least(F.col("cap").cast("double"), F.col("weight") * level).alias("target"))


def plan(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per source how often it is taken whole, and which draws are taken once more.

    For the fraction, documents are taken in the order of their draws while they fit. The
    gap that is left is closed by the one other document whose size comes nearest to it, if
    that is closer than leaving it. `last_draw` and `closing_draw` name them.
    """
    per_source = materialize(
        targets(sized, weights, max_epochs)
        .withColumn("repeats", F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)))
        .withColumn("part", F.col("target") - F.col("repeats") * F.col("source_size")), "mix-targets")
    slice_of = F.shiftright("draw", _SLICE_SHIFT)
    slices = sized.groupBy("source", slice_of.alias("slice")).agg(F.sum("size").alias("words"))
    ordered = Window.partitionBy("source").orderBy("slice")
    reached = slices.withColumn("before", F.sum("words").over(ordered) - F.col("words"))
    own = per_source.select(F.col("source").alias("of"), "part")
    # The slice in which the part is used up; all slices before it are taken.
    cut = reached.join(own, F.col("source").eqNullSafe(F.col("of"))).filter(F.col("before") <= F.col("part")) \
        .groupBy("source").agg(F.max_by(F.struct("slice", "before", "part"), "slice").alias("cut"))
    inside = sized.join(cut.select(F.col("source").alias("of"), "cut.*"),
                        sized["source"].eqNullSafe(F.col("of")) & (slice_of == F.col("slice")))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("draw")) + F.col("before")
    fits = inside.withColumn("reached", running).groupBy("source").agg(
        F.max(F.when(F.col("reached") <= F.col("part"), F.col("draw"))).alias("fitting"),
        F.first("slice").alias("slice"), F.first("part").alias("part"),
        F.coalesce(F.max(F.when(F.col("reached") <= F.col("part"), F.col("reached"))), F.first("before")).alias("used"))
    ends = materialize(fits.select(
        F.col("source").alias("of"),
        # Null if nothing fits in the lowest slice, which begins with the smallest draw that there is.
        F.coalesce("fitting", F.try_subtract(F.shiftleft(F.col("slice").cast("long"), _SLICE_SHIFT), F.lit(1))).alias("last_draw"),
        (F.col("part") - F.col("used")).alias("gap")), "mix-ends")
    left = sized.join(ends, sized["source"].eqNullSafe(F.col("of"))).filter(F.coalesce(F.col("draw") > F.col("last_draw"), F.lit(True)))
    off = F.abs(F.col("size") - F.col("gap"))
    closing = left.filter(off < F.col("gap")).groupBy("source").agg(
        F.min_by("draw", F.struct(off, "draw")).alias("closing_draw")).withColumnRenamed("source", "closes")
    return materialize(
        per_source.join(ends, F.col("source").eqNullSafe(F.col("of")), "left")
        .join(closing, F.col("source").eqNullSafe(F.col("closes")), "left")
        .select("source", "source_size", "target", "repeats", "last_draw", "closing_draw"), "mix-plan")


def times(drawn: Column) -> Column:
    """How often the mix takes a document, given its draw and its source's row of the plan."""
    once_more = F.coalesce((drawn <= F.col("last_draw")) | (drawn == F.col("closing_draw")),
                           drawn <= F.col("last_draw"), F.lit(False))
    return (F.col("repeats") + once_more.cast("long")).cast("int")


def taken_words(docs: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, and the words that the mix takes of it."""
    sized = sizes(docs)
    sources = plan(sized).withColumnRenamed("source", "of")
    return sized.join(sources, sized["source"].eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times(F.col("draw"))).alias("taken"))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document's row as often as the mix takes it, with its own columns only.

    Documents without words add nothing to it and are left out.
    """
    sources = plan(sizes(docs)).withColumnRenamed("source", "of")
    packed = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc"))
    packed = packed.filter(F.col("doc.text").rlike(r"[^ \t\n\x0B\f\r]"))
    joined = packed.join(sources, F.col("doc.source").eqNullSafe(F.col("of")))
    repeated = joined.select("doc", F.explode(F.array_repeat(F.lit(0), times(draw(F.col("doc.doc_id"))))).alias("copy"))
    return repeated.select("doc.*")
