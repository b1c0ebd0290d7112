"""Ordered scans (prefix sums, last-seen and next values) that do not funnel a key into one task.

A window ``partitionBy(key).orderBy(x)`` sends every row of a key to one task. That is fine
for small keys but not for a global order (AUC, cumulative distributions) or a hot key (one
user holding a third of the rows). ``ordered_scan`` splits each key's order range into
buckets, runs the window inside ``(key, bucket)``, and adds what earlier buckets contribute
from a small per-bucket summary:

1. Rows are partitioned by range of (key, order), and the partition is the bucket. A key with many
   rows spreads over many buckets; equal order values share one.
2. Each ``(key, bucket)`` is summarised by its sums, its last non-NULL values and its first
   row. The summary has one row per non-empty bucket.
3. A window over the summary, ordered by bucket, gives each bucket the sums and last values
   of all earlier buckets and the first row of the next one.
4. The row-level window runs per ``(key, bucket)`` and is combined with step 3.

The summary is broadcast if it is counted and found small, and joined on ``(key, bucket)`` otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The per-bucket summary is broadcast only up to this many rows; beyond it, it is joined.
MAX_BROADCAST_ROWS = 200_000

_P = "__os_"
_O = _P + "order"
_B = _P + "bucket"
_K = _P + "key"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it to the session's checkpoint folder.

    Used where a frame is read several times (a quantile pass, a summary and the final
    window), so it is computed once and survives the loss of an executor.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        from clickwise.workspace import shared_root

        sc.setCheckpointDir(f"{shared_root(df.sparkSession)}/clickwise/checkpoints")
    # A reliable checkpoint writes in a second job; keeping the rows cached meanwhile stops
    # that job from computing them again.
    cached = df.persist()
    written = cached.checkpoint(eager=True)
    cached.unpersist()
    return written


def ordered_scan(
    df: DataFrame,
    keys: list[str],
    order: Column,
    sums: dict[str, Column] | None = None,
    lasts: dict[str, Column] | None = None,
    nexts: dict[str, Column] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add ordered-scan columns to ``df``, per ``keys``, in ascending ``order``.

    - ``sums[name]``: the sum of the expression over rows whose order value is at most the
      current row's (ties included).
    - ``lasts[name]``: the expression's value on the last row, in order and ties included,
      where it is not NULL; NULL when there is none.
    - ``nexts[name]``: the expression's value on the following row; order values must be
      distinct within a key for this to be well defined. NULL on the last row.

    ``order`` must be numeric. ``buckets`` sets the number of ranges; without it the session's shuffle
    settings do, so ranges follow the size of the data.
    """
    sums = sums or {}
    lasts = lasts or {}
    nexts = nexts or {}
    keyed = keys or [_K]
    rows = df.withColumn(_O, order.cast("double"))
    if not keys:
        rows = rows.withColumn(_K, F.lit(0))
    for name, expr in {**sums, **lasts, **nexts}.items():
        rows = rows.withColumn(f"{_P}in_{name}", expr)
    ranged = rows.repartitionByRange(*([buckets] if buckets else []), *keyed, _O)
    # Written once, so that every later pass sees the same ranges.
    rows = materialize(ranged.withColumn(_B, F.spark_partition_id().cast("long")))

    # Per-bucket summary: totals, last non-NULL values and the first row's next-values.
    aggs = [F.sum(f"{_P}in_{n}").alias(f"{_P}bs_{n}") for n in sums]
    aggs += [
        F.max(F.when(F.col(f"{_P}in_{n}").isNotNull(), F.struct(F.col(_O), F.col(f"{_P}in_{n}").alias("v"))))
        .alias(f"{_P}bl_{n}")
        for n in lasts
    ]
    aggs += [F.min(F.struct(F.col(_O), F.col(f"{_P}in_{n}").alias("v"))).alias(f"{_P}bf_{n}") for n in nexts]
    aggs.append(F.count(F.lit(1)).alias(_P + "n"))
    summary = rows.groupBy(*keyed, _B).agg(*aggs)
    before = Window.partitionBy(*keyed).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    by_bucket = Window.partitionBy(*keyed).orderBy(_B)
    offsets = summary.select(
        *keyed,
        _B,
        *[F.coalesce(F.sum(f"{_P}bs_{n}").over(before), F.lit(0)).alias(f"{_P}off_{n}") for n in sums],
        *[F.last(F.col(f"{_P}bl_{n}.v"), ignorenulls=True).over(before).alias(f"{_P}prev_{n}") for n in lasts],
        *[F.lead(F.col(f"{_P}bf_{n}.v")).over(by_bucket).alias(f"{_P}nb_{n}") for n in nexts],
    )
    offsets = materialize(offsets)
    if offsets.count() <= MAX_BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    # Null-safe on the keys, so a NULL key value is a group of its own rather than lost.
    join_cols = [*keyed, _B]
    offsets = offsets.select(
        *[F.col(c).alias(f"{_P}r_{c}") for c in join_cols],
        *[c for c in offsets.columns if c not in join_cols],
    )
    cond = None
    for c in join_cols:
        eq = F.col(c).eqNullSafe(F.col(f"{_P}r_{c}"))
        cond = eq if cond is None else cond & eq
    joined = rows.join(offsets, cond, "inner")

    upto = (
        Window.partitionBy(*keyed, _B).orderBy(_O)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    in_order = Window.partitionBy(*keyed, _B).orderBy(_O)
    out = joined
    for n in sums:
        out = out.withColumn(n, F.coalesce(F.sum(f"{_P}in_{n}").over(upto), F.lit(0)) + F.col(f"{_P}off_{n}"))
    for n in lasts:
        out = out.withColumn(
            n, F.coalesce(F.last(f"{_P}in_{n}", ignorenulls=True).over(upto), F.col(f"{_P}prev_{n}"))
        )
    for n in nexts:
        lead = F.lead(f"{_P}in_{n}").over(in_order)
        is_last = F.lead(F.lit(1)).over(in_order).isNull()
        out = out.withColumn(n, F.when(is_last, F.col(f"{_P}nb_{n}")).otherwise(lead))
    drop = [c for c in out.columns if c.startswith(_P)]
    return out.drop(*drop)
