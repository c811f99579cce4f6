"""Grouped aggregates.

Every aggregate here is either declarative (partial aggregation happens on the
map side, so one hot key does not land whole in one task) or runs over
already-aggregated rows whose count is bounded by the number of groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def box_stats(df: DataFrame, keys: str | Sequence[str], col: str, whisker: float = 1.5) -> DataFrame:
    """Box-plot statistics per group of observations.

    Quartiles are linearly interpolated (``percentile``).  A whisker is the most
    extreme observed value within ``whisker`` IQRs of its quartile, held at the
    quartile when no value lies between them; values beyond the whiskers are
    outliers, listed ascending.  Output: keys, n, mean, q1, median, q3,
    whisker_low, whisker_high, outliers.

    Two aggregations and no gathered group: the first gives counts, means and
    quartiles (``percentile`` keeps one count per distinct value); the fences
    are joined back to the observations, and the second takes the whiskers as
    conditional minimum and maximum.  A value lies beyond its whisker exactly
    when it lies beyond its fence, so only the outliers are ever collected.
    NULL group keys form a group of their own.
    """
    keys = _cols(keys)
    obs = df.where(F.col(col).isNotNull()).select(*keys, F.col(col).alias("__v"))
    quartiles = obs.groupBy(*keys).agg(
        F.count("__v").alias("n"),
        F.avg(F.col("__v").cast("double")).alias("mean"),
        F.percentile("__v", [0.25, 0.5, 0.75]).alias("__q"),
    )
    q1, q3 = F.col("__q")[0], F.col("__q")[2]
    fences = quartiles.select(
        *[F.col(k).alias("__k_" + k) for k in keys],
        "n",
        "mean",
        q1.alias("q1"),
        F.col("__q")[1].alias("median"),
        q3.alias("q3"),
        (q1 - F.lit(whisker) * (q3 - q1)).alias("__low"),
        (q3 + F.lit(whisker) * (q3 - q1)).alias("__high"),
    )
    same_group = [F.col(k).eqNullSafe(F.col("__k_" + k)) for k in keys]
    condition = same_group[0]
    for c in same_group[1:]:
        condition = condition & c
    v = F.col("__v")
    beyond = (v < F.col("__low")) | (v > F.col("__high"))
    return (
        obs.join(fences, condition, "inner")
        .groupBy(*keys, "n", "mean", "q1", "median", "q3")
        .agg(
            F.least(F.min(F.when(v >= F.col("__low"), v)).cast("double"), F.col("q1")).alias("whisker_low"),
            F.greatest(F.max(F.when(v <= F.col("__high"), v)).cast("double"), F.col("q3")).alias("whisker_high"),
            F.array_sort(F.collect_list(F.when(beyond, v))).alias("outliers"),
        )
        .select(*keys, "n", "mean", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")
    )


def first_per_key(df: DataFrame, keys: str | Sequence[str], order_by: str, values: Sequence[str]) -> DataFrame:
    """Per key, the ``values`` of the row with the smallest ``order_by``; NULL keys dropped.

    Repeated values are reduced first by an aggregate that needs no sort; only
    the distinct ones meet ``min_by``, which sorts where values are text.
    """
    keys = _cols(keys)
    picked = F.min_by(F.struct(*[F.col(c) for c in values]), F.col(order_by)).alias("__first")
    return (
        df.where(F.col(order_by).isNotNull())
        .na.drop(subset=keys)
        .groupBy(*keys, *values)
        .agg(F.min(order_by).alias(order_by))
        .groupBy(*keys)
        .agg(picked)
        .select(*keys, *[F.col("__first." + c).alias(c) for c in values])
    )


def distinct_counts(df: DataFrame, keys: str | Sequence[str], cols: Mapping[str, str], rows: str) -> DataFrame:
    """Per group, its ``rows`` and the exact number of distinct non-NULL values of several columns.

    ``cols`` maps each result to its column.  One pass: every row is repeated
    once per column, so the columns' values are told apart and counted side by
    side, before and after a single shuffle per phase.
    """
    keys = _cols(keys)
    counts = [F.count_distinct(F.col(c)).alias(name) for name, c in cols.items()]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(rows), *counts)


def top_values(df: DataFrame, keys: str | Sequence[str], value: str, k: int) -> DataFrame:
    """Per group, the ``k`` non-NULL values that most rows hold: keys, rank (from 1), value, n and share.

    A tie goes to the smaller value.  ``share`` is out of all rows of the group
    with a value.  Tasks keep at most k values of a group before the last
    shuffle.
    """
    keys = _cols(keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("__all"))
    order = Window.partitionBy(*keys).orderBy(F.col("n").desc(), value)
    top = counts.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= k)
    share = (F.col("n").cast("double") / F.col("__all")).alias("share")
    return top.join(totals, keys).select(*keys, "rank", value, "n", share)


def most_frequent(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    alias: str | None = None,
    entity: str | None = None,
) -> DataFrame:
    """Per group, the non-NULL value held by the most rows (or distinct ``entity`` values).

    A tie goes to the smallest value.  Counting is a partial aggregation and
    the pick is ``min_by`` over (-count, value), so no group is gathered in
    one place.
    """
    keys = _cols(keys)
    present = df.where(F.col(value).isNotNull())
    if entity is None:
        counts = present.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    else:
        counts = present.select(*keys, value, entity).distinct().groupBy(*keys, value).agg(
            F.count(F.lit(1)).alias("__n")
        )
    order = F.struct((-F.col("__n")).alias("n"), F.col(value).alias("v"))
    return counts.groupBy(*keys).agg(F.min_by(F.col(value), order).alias(alias or value))
