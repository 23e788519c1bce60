"""Exact ranks and quantiles without funnelling a group through one task.

A window partitioned by a low-cardinality key (a class label, a column name)
runs on as many tasks as there are keys.  ``positions`` instead:

1. range-partitions the rows on (group, order) into buckets and checkpoints
   them, so bucket membership is fixed even if a stage is recomputed;
2. sums the weight of every (group, bucket) -- a table of at most
   buckets + groups rows -- and turns it into running offsets;
3. adds each row's running weight inside its bucket to its bucket's offset.

Every step is a bounded shuffle; the offsets table is bounded by the bucket
count plus the group count, so it is broadcast for rankings within a few
groups (columns, classes) and joined like any table for rankings within many
groups (such as the visits of every vehicle).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"


def _buckets(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def positions(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str | Column],
    weight: str | Column | None = None,
    out: str = "before",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out``: total weight of the rows strictly before each row in its group's order.

    ``order_cols`` should order rows within a group uniquely (callers add a key
    as the last column); ``weight`` defaults to 1 per row, so ``out`` is then
    the 0-based row number.  Group columns must not be null.  A hot group is
    split across buckets like any other range of rows.
    """
    from skiplens.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    w = F.lit(1).cast("bigint") if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    orders = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = (
        df.withColumn("_w", w)
        .repartitionByRange(_buckets(df, buckets), *[F.col(g) for g in group_cols], *orders)
        .withColumn(_BUCKET, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy(*group_cols, _BUCKET).agg(F.sum("_w").alias("_bucket_w"))
    running = Window.partitionBy(*group_cols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, _BUCKET,
                            F.coalesce(F.sum("_bucket_w").over(running), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*group_cols, _BUCKET).orderBy(*orders).rowsBetween(Window.unboundedPreceding, -1)
    # The offsets table has at most buckets + groups rows; adaptive execution broadcasts it
    # when that is small (few groups) and shuffles it when a ranking has many groups.
    ranked = ranged.join(offsets, [*group_cols, _BUCKET])
    return ranked.withColumn(
        out, F.col("_offset") + F.coalesce(F.sum("_w").over(local), F.lit(0))
    ).drop("_w", "_offset", _BUCKET)


def exact_quantiles(
    values: DataFrame,
    group_col: str,
    value_col: str,
    probabilities: list[float],
    names: list[str],
) -> DataFrame:
    """Per group, the quantiles of ``value_col`` by linear interpolation.

    The quantile q lies at 0-based position q * (n - 1) of the sorted non-null
    values; between two positions the value is interpolated linearly.  Values
    are first counted per distinct value, so repeated values cost nothing.
    Returns one row per group with one column per name; groups without values
    are absent.
    """
    counted = (values.where(F.col(value_col).isNotNull())
               .groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("_n")))
    placed = positions(counted, [group_col], [value_col], weight="_n", out="_before")
    sizes = counted.groupBy(group_col).agg(F.sum("_n").alias("_total"))
    targets = sizes.select(
        F.col(group_col).alias("_tg"),
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("_q"), (F.lit(p) * (F.col("_total") - 1)).alias("_pos"))
            for i, p in enumerate(probabilities)
        ])).alias("_t"),
    ).select("_tg", "_t._q", "_t._pos")
    targets = targets.select(
        "_tg", "_q", "_pos",
        F.explode(F.array(F.floor("_pos"), F.ceil("_pos"))).alias("_rank"),
    ).withColumn("_side", F.when(F.col("_rank") == F.floor("_pos"), F.lit(0)).otherwise(F.lit(1)))
    # Few target rows (groups x quantiles x 2): broadcast them against the value ranges.
    hits = placed.join(
        F.broadcast(targets),
        (F.col(group_col) == F.col("_tg"))
        & (F.col("_before") <= F.col("_rank")) & (F.col("_rank") < F.col("_before") + F.col("_n")),
    ).select(F.col("_tg").alias(group_col), "_q", "_pos", "_side", F.col(value_col).cast("double").alias("_v"))
    per_q = hits.groupBy(group_col, "_q", "_pos").agg(
        F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias("_hi"),
    )
    per_q = per_q.withColumn(
        "_value",
        F.when(F.col("_hi").isNull(), F.col("_lo"))
        .otherwise(F.col("_lo") + (F.col("_hi") - F.col("_lo")) * (F.col("_pos") - F.floor("_pos"))),
    )
    return per_q.groupBy(group_col).agg(*[
        F.max(F.when(F.col("_q") == i, F.col("_value"))).alias(name) for i, name in enumerate(names)
    ])


def dense_codes(values: DataFrame, group_col: str, value_col: str, out: str = "code") -> DataFrame:
    """Per group, each distinct non-null value with its 0-based rank in ascending order."""
    distinct = values.where(F.col(value_col).isNotNull()).select(group_col, value_col).distinct()
    return positions(distinct, [group_col], [value_col], out=out).withColumn(out, F.col(out).cast("int"))


def largest_remainder_quotas(class_counts: dict, total: int) -> dict:
    """Share ``total`` among classes in proportion to their counts.

    Each class gets floor(total * n_c / n); the rows left over go one each to
    the classes with the largest remainders (ties by class ascending).
    """
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    quotas = {c: (total * k) // n for c, k in class_counts.items()}
    left = total - sum(quotas.values())
    by_remainder = sorted(class_counts, key=lambda c: (-((total * class_counts[c]) % n), c))
    for c in by_remainder[:left]:
        quotas[c] += 1
    return quotas


def holdout_size(n: int, test_size: float) -> int:
    """ceil(test_size * n) computed exactly, the number of rows held out for test."""
    share = Fraction(str(test_size))
    return int(-((-n * share.numerator) // share.denominator))
