"""Mix the sources of a corpus to target weights by hash thresholds.

Every document has a fixed pseudo-random point, a hash of its id. A source that should give 1.3
times its words gives each document once, and those whose point lies under a threshold once more.
The threshold is found from histograms: words are summed per source and range of points, the
running sum shows in which range the budget ends, and only that range is divided again. Nothing is
sorted, and a larger budget takes all that a smaller one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.tables import count_words, store

#: Points have PASSES * BITS bits; each pass divides the boundary range into 2**BITS parts.
BITS, PASSES = 12, 5


def point(doc_id: Column, text: Column, seed: int) -> Column:
    """The document's point: a hash of its id, or of its text if it has none, between 0 and 2**60."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, F.when(doc_id.isNull(), text)), 64 - BITS * PASSES)


def targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words each source should give: ``source, source_size, target``.

    ``sizes`` has ``source, size``. Sources ordered by code point, null last, take the weights in
    turn and divide ``share`` times all words. No source gives more than ``most`` times its own
    words; what it can't give goes to the others by weight. With sources ordered by how soon they
    are full, the level they fill up to is the largest of (words left) / (weight left).
    The windows run over one row for each source, not over documents.
    """
    table = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    by_fill = everything.orderBy("fill", F.col("source").asc_nulls_last())
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(table, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))))
        .withColumn("most", F.col("source_size") * F.lit(float(most)))
        .withColumn("fill", F.col("most") / F.col("weight"))
        .withColumn("full", F.sum("most").over(by_fill) - F.col("most"))
        .withColumn("open", F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("left", F.sum("source_size").over(everything) * F.lit(float(share)) - F.col("full"))
        .withColumn("level", F.max(F.col("left") / F.col("open")).over(everything))
        .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))
    )


def thresholds(sizes: DataFrame, goals: DataFrame) -> DataFrame:
    """Turn targets into whole repeats and a threshold: ``source, source_size, target, repeats, under``.

    ``sizes`` has ``source, point, size``. Documents of a source are taken ``repeats`` times, and
    once more if their point is less than ``under``.
    """
    size = F.col("source_size")
    repeats = F.when(size > 0, F.floor(F.col("target") / size)).otherwise(0)
    state = goals.select(
        F.col("source").alias("of"), "source_size", "target", repeats.alias("repeats"),
        (F.col("target") - repeats * size).alias("budget"), F.lit(0).cast("long").alias("below"), F.lit(0).cast("long").alias("prefix"),
    )
    keys = ["of", "source_size", "target", "repeats", "budget", "below", "prefix"]
    for k in range(PASSES):
        inside = F.shiftrightunsigned("point", BITS * (PASSES - k)) == F.col("prefix")
        part = F.shiftrightunsigned("point", BITS * (PASSES - k - 1))
        running = F.sum("words").over(Window.partitionBy("of").orderBy("part")) + F.col("below")
        state = (
            sizes.join(state, F.col("source").eqNullSafe(F.col("of")) & inside)
            .groupBy(*keys, part.alias("part")).agg(F.sum("size").alias("words"))
            .withColumn("after", running)
            .where((F.col("after") > F.col("budget")) & (F.col("after") - F.col("words") <= F.col("budget")))
            .select("of", "source_size", "target", "repeats", "budget", (F.col("after") - F.col("words")).alias("below"),
                    F.col("part").alias("prefix"), "words")
        )
    # What is left of the boundary range is one document; it is taken if that brings the sum nearer.
    nearer = (F.col("budget") - F.col("below")) * 2 >= F.col("words")
    under = F.col("prefix") + F.when(nearer, 1).otherwise(0)
    return state.select(F.col("of").alias("source"), "source_size", "target", "repeats", under.alias("under"))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        seed: int = 17) -> DataFrame:
    """How often the mix takes each document: ``row, size, source_size, target, copies``.

    ``docs`` needs ``doc_id, text, source``; ``row`` is the whole input row as a struct, so further
    columns of any name pass through. Sizes are words. Null texts and texts without words have size
    0; a source with no words at all has target 0 and none of its documents is taken. A null source
    is a source of its own. Repeated rows share one decision, as do rows without an id that are equal in text.
    An empty table gives an empty one.
    """
    at = point(F.col("doc_id"), F.col("text"), seed)
    sizes = store(docs.select("source", at.alias("point"), count_words(F.col("text")).alias("size")), "mix-sizes")
    goals = store(targets(sizes, weights, share, most), "mix-targets")
    limits = store(thresholds(sizes, goals), "mix-thresholds").select(
        F.col("source").alias("limited"), "repeats", "under")
    # Both tables have one row for each source; Spark sees their size and broadcasts them if small.
    return (
        docs.select(F.struct("*").alias("row"))
        .select("row", count_words(F.col("row.text")).alias("size"), point(F.col("row.doc_id"), F.col("row.text"), seed).alias("point"))
        .join(goals, F.col("row.source").eqNullSafe(F.col("source")))
        .join(limits, F.col("row.source").eqNullSafe(F.col("limited")), "left")
        .select("row", "size", "source_size", "target", F.coalesce(
            F.col("repeats") + F.when(F.col("point") < F.col("under"), 1).otherwise(0), F.lit(0)).cast("int").alias("copies"))
    )


def mixed_corpus(docs: DataFrame, copy: str | None = None, **settings) -> DataFrame:
    """The mixed corpus itself: each row as often as the mix takes it, with the columns of ``docs``.

    ``copy`` names a further column that numbers the copies of a row from 1, in place of one of that name in ``docs``.
    """
    taken = mix(docs, **settings).where("copies > 0")
    number = [F.col("number").alias(copy)] if copy else []
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c != copy]
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("number")).select(*kept, *number)
