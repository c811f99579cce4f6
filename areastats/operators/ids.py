"""Dense 0-based row ids in the order of a key, without a single-task sort.

A global ``row_number()`` window puts every row in one task.  Instead the key
range is cut into buckets of roughly equal size, each bucket is numbered by a
window partitioned by bucket, and every bucket's offset is the running total of
the bucket sizes before it.  The bucket table has one row per bucket, so the
offsets are computed and broadcast at a size bounded by the bucket count.

Numbers are cut at approximate quantiles, which are plain literals once
computed.  Other keys are dealt out by Spark's range partitioning; the rows are
stored with their range, so a recomputed task gives the same ids.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastats.session import stored

DEFAULT_ROWS_PER_BUCKET = 2_000_000
_BUCKET = "__id_bucket"
_OFFSET = "__id_offset"


def _with_bucket(df: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    if buckets <= 1:
        return df.withColumn(_BUCKET, F.lit(0))
    numeric = dict(df.dtypes)[keys[0]] in ("tinyint", "smallint", "int", "bigint", "float", "double")
    if numeric:
        probabilities = [i / buckets for i in range(1, buckets)]
        bounds = sorted({b for b in df.approxQuantile(keys[0], probabilities, 1.0 / (4 * buckets)) if b is not None})
        if not bounds:
            return df.withColumn(_BUCKET, F.lit(0))
        from pyspark.ml.feature import Bucketizer

        # Binary search over the boundaries, inside the JVM.
        bucketizer = Bucketizer(
            splits=[-math.inf, *bounds, math.inf], inputCol=keys[0], outputCol=_BUCKET, handleInvalid="keep"
        )
        bucketed = bucketizer.transform(df)
        return bucketed.withColumn(
            _BUCKET, F.when(F.col(keys[0]).isNull(), F.lit(-1)).otherwise(F.col(_BUCKET).cast("int"))
        )
    return stored(
        df.repartitionByRange(buckets, *[F.col(k).asc_nulls_first() for k in keys]).withColumn(_BUCKET, F.spark_partition_id())
    )


def assign_row_id(
    df: DataFrame,
    order_by: str | Sequence[str],
    id_col: str = "row_id",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``id_col``: the 0-based rank of each row by ``order_by`` ascending.

    The ids are dense and unique; they follow the key order exactly when the
    keys are unique.  The work for a row doesn't depend on the number of buckets.
    """
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    n = df.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    tagged = _with_bucket(df, keys, buckets)
    sizes = tagged.groupBy(_BUCKET).count()
    offsets = sizes.select(
        _BUCKET,
        (F.sum("count").over(Window.orderBy(_BUCKET)) - F.col("count")).alias(_OFFSET),
    )
    within = Window.partitionBy(_BUCKET).orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    return (
        tagged.join(F.broadcast(offsets), _BUCKET)
        .withColumn(id_col, (F.col(_OFFSET) + F.row_number().over(within) - 1).cast("long"))
        .drop(_BUCKET, _OFFSET)
    )
