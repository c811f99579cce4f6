"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept.  ``run`` stores
every stage's result as Parquet in the session's shared folder and reads it
back, so a lost executor or a later failure repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.llm import line_dedup, mixing, packing, quality, queries, simhash
from areastats.session import output_dir, prepare_checkpoints


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, finds good."""
    model = quality.fit_quality(queries.labelled_examples(docs, queries.read(spark, data_dir, "labels"), "quality"))
    return quality.score_quality(docs, model, score="__score").where(F.col("__score") >= queries.GOOD_FROM).drop("__score")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated passages; those that consisted of nothing else go."""
    cut = line_dedup.remove_repeated_lines(docs)
    emptied = (F.col("n_removed_lines") > 0) & (F.trim(F.col("text")) == "")
    return cut.where(~emptied).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    prepare_checkpoints(spark)
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the target mix of domains, languages and sources."""
    prepare_checkpoints(spark)
    mixed = mixing.mix_sources(queries.mixing_levels(docs), queries.MIX_LEVELS, queries.MIX_WEIGHTS, budget_share=0.9)
    return mixed.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all pieces of the tokenised documents in training sequences."""
    prepare_checkpoints(spark)
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_passages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    folder = output_dir(spark, "corpus", uuid.uuid4().hex)
    docs = queries.read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
