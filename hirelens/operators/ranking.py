"""Running totals over a global order without a single-task window.

A window ordered over a whole group runs in one task. Here the ordered rows
are cut into buckets by approximate quantiles of the ordering column; each
bucket's total is computed by aggregation, the bucket offsets by a window
over the small bucket table, and the running sum inside each bucket by a
window partitioned by (group, bucket). Every task then sees about
``1 / n_buckets`` of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order_col: str,
    values: Sequence[str],
    descending: bool = True,
    n_buckets: int = 64,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the same group at or before each row.

    Rows must be unique per (``groups``, ``order_col``, ``tiebreak``): to
    count rows tied on ``order_col`` together, pre-aggregate them first.
    "Before" means a greater ``order_col`` when ``descending``; ``tiebreak``
    columns order rows with equal ``order_col`` (ascending). There should be
    few groups: one row for each, and one for each of its buckets, is sent to
    all tasks, so that no task gets a whole group.
    """
    groups = list(groups)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.groupBy(*groups).agg(F.percentile_approx(order_col, probs, 10 * n_buckets).alias("_bounds"))
    bucket = F.size(F.filter(F.col("_bounds"), lambda b: b < F.col(order_col)))
    keyed = df.join(F.broadcast(bounds), groups, "inner") if groups else df.crossJoin(bounds)
    keyed = keyed.withColumn("_bucket", bucket).drop("_bounds")
    bucket_order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    totals = keyed.groupBy(*groups, "_bucket").agg(*[F.sum(v).alias("_t_" + v) for v in values])
    before = Window.partitionBy(*groups).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_bucket", *[
        F.coalesce(F.sum("_t_" + v).over(before), F.lit(0)).alias("_o_" + v) for v in values])
    within = Window.partitionBy(*groups, "_bucket").orderBy(
        F.col(order_col).desc() if descending else F.col(order_col).asc(), *tiebreak
    ).rowsBetween(Window.unboundedPreceding, 0)
    out = keyed.join(F.broadcast(offsets), [*groups, "_bucket"])
    return out.select(*df.columns, *[(F.col("_o_" + v) + F.sum(v).over(within)).alias("cum_" + v) for v in values])
