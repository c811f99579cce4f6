"""Each document's successor in id order, without a sort of the whole table in one task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attach_next_text(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", next_text: str = "next_text") -> DataFrame:
    """``documents`` with the text that follows in ascending order of a numeric id; the last row gets the first text.

    Ids are cut into ranges, one for each shuffle partition.  Texts move once,
    to their range; a copy of each range's first text also goes to the range
    before it.  A NULL id comes first; rows with equal ids are ordered by a
    hash of their text.
    """
    ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted({c for c in documents.approxQuantile(doc_id, [i / ranges for i in range(1, ranges)], 0.2 / ranges) if c})
    if cuts:
        from pyspark.ml.feature import Bucketizer

        ranged = Bucketizer(
            splits=[-math.inf, *cuts, math.inf], inputCol=doc_id, outputCol="__range", handleInvalid="keep"
        ).transform(documents)
        ranged = ranged.withColumn("__range", F.when(F.col(doc_id).isNull(), -1).otherwise(F.col("__range").cast("int")))
    else:
        ranged = documents.withColumn("__range", F.when(F.col(doc_id).isNull(), -1).otherwise(0))
    # One row per range: at most one more than there are shuffle partitions.
    firsts = sorted(ranged.groupBy("__range").agg(F.min(doc_id)).collect(), key=lambda r: r[0])
    if not firsts:
        return documents.withColumn(next_text, F.col(text))
    before = documents.sparkSession.createDataFrame(
        [(firsts[i][1], firsts[i - 1][0]) for i in range(len(firsts))], "__first long, __before int"
    )
    copies = documents.join(F.broadcast(before), F.col(doc_id).eqNullSafe(F.col("__first"))).select(
        *documents.columns, F.col("__before").alias("__range"), F.lit(1).alias("__copy")
    )
    following = Window.partitionBy("__range").orderBy("__copy", F.col(doc_id).asc_nulls_first(), F.xxhash64(text))
    return (
        ranged.withColumn("__copy", F.lit(0)).unionByName(copies)
        .withColumn(next_text, F.lead(text).over(following))
        .where("__copy = 0").drop("__copy", "__range")
    )
