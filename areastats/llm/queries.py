"""Named queries over the corpus tables of a data folder: documents, labels, pages, embeddings and conversations."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from areastats.llm import (
    conversation_tree, fingerprints, html, line_dedup, mixing, packing, quality, quality_rules, runs, simhash, toxicity, urls, vector_search,
)
from areastats.llm.order import attach_next_text
from areastats.session import prepare_checkpoints, ship_package

TRAINING_DOCUMENTS = 20_000
GOOD_FROM = 0.7
TOXIC_FROM = 0.3

#: Which URLs are wanted whatever they look like, and which are not.
URL_RULES = (
    urls.Rule("com", "/", "allow"),
    urls.Rule("example.com", "/en/", "block"),
    urls.Rule("www.example.com", "/en/", "allow"),
    urls.Rule("net", "/es/", "block"),
    urls.Rule("net", "/fr/", "block"),
)

#: The mix: first the domain (the largest source is a general crawl), then language, then source.
MIX_LEVELS = ("domain", "lang", "source")
MIX_WEIGHTS = {
    ("crawl",): 1.0, ("curated",): 3.0,
    ("crawl", "en"): 4.0, ("crawl", "de"): 2.0, ("crawl", "fr"): 2.0, ("crawl", "es"): 2.0,
    ("curated", "en"): 4.0, ("curated", "de"): 2.0, ("curated", "fr"): 2.0, ("curated", "es"): 2.0,
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    prepare_checkpoints(spark)
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents never serves training; it measures how well models do."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def labelled_examples(documents: DataFrame, labels: DataFrame, label: str, max_rows: int = TRAINING_DOCUMENTS) -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled documents outside the held-out part, chosen by a hash of the id."""
    chosen = (
        labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
        .select("doc_id", label).distinct().orderBy(F.xxhash64("doc_id"), "doc_id", label).limit(max_rows)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", label)


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mixing_levels(documents: DataFrame) -> DataFrame:
    """``documents`` with their domain."""
    return documents.withColumn("domain", F.when(F.col("source") == "src0", "crawl").otherwise("curated"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is: score, and 1 from ``GOOD_FROM`` up."""
    documents = read(spark, data_dir, "documents")
    model = quality.fit_quality(labelled_examples(documents, read(spark, data_dir, "labels"), "quality"))
    return quality.score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    return quality_rules.apply_quality_rules(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_removed_lines",
        "base_failed", "depleted", "kept",
    )


def _edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the start of the following text."""
    replaced = len(text) // 4
    return text[: len(text) - replaced] + following[:replaced]


@F.pandas_udf(StructType([
    StructField("fingerprint", StringType()), StructField("edited_fingerprint", StringType()),
    StructField("near_edited", DoubleType()), StructField("near_next", DoubleType()),
]))
def _compare(texts: pd.Series, next_texts: pd.Series) -> pd.DataFrame:
    rows, known = [], (None, "")
    for text, following in zip(texts, next_texts):
        own = known[1] if text == known[0] else fingerprints.fingerprint(text)
        # Rows come in order, so the next text is mostly the next row's.
        known = (following, fingerprints.fingerprint(following))
        edited = fingerprints.fingerprint(_edited(text, following))
        rows.append((own, edited, fingerprints.likeness(own, edited), fingerprints.likeness(own, known[1])))
    return pd.DataFrame(rows, columns=["fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they and the next document's are.

    The edited version ends in the start of the next document instead of its own last quarter.
    """
    documents = read(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    replaced = F.expr("length(text) div 4")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - replaced.cast("int")),
        F.substring("next_text", F.lit(1), replaced.cast("int")),
    )
    return attach_next_text(documents).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        _compare("text", "next_text").alias("compared"),
    ).select("doc_id", "n_chars", "edited_sha256", "compared.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id it links to."""
    groups = simhash.group_near_duplicates(read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every tokenised document stands in training sequences."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file())


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents chosen for the target mix, with their words and number of passes."""
    documents = mixing_levels(read(spark, data_dir, "documents"))
    return mixing.mix_sources(documents, MIX_LEVELS, MIX_WEIGHTS, max_passes=2).select(
        "doc_id", *MIX_LEVELS, mixing.word_count().alias("n_words"), "passes"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, 1 from ``TOXIC_FROM`` up, and the offsets of toxic spans."""
    documents = read(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(labelled_examples(documents, read(spark, data_dir, "labels"), "toxic"))
    return toxicity.score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "spans",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages that an earlier document, or an earlier part of it, already has."""
    cut = line_dedup.remove_repeated_lines(read(spark, data_dir, "documents"))
    n_chars = F.when(F.col("n_removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, judged by its URL alone.

    URLs for training are labelled by telling words in their host names.
    """
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    model = urls.fit_url_model(pages.withColumn("unwanted", urls.label_by_words(F.col("url"))))
    return urls.judge_urls(pages, URL_RULES, model).select("page_id", "host", "path", "rule", "verdict", "unwanted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    return html.extract_main_text(pages, html.fit_extractor()).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_vectors(spark: SparkSession, data_dir: str, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every ``every``-th embedding, components in steps of 1/``scale``."""
    vectors = read(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), vector_search.quantized("embedding", scale).alias("vector")
    )
    found = vector_search.search_top_k(vectors, vectors.where(F.col("id") % every == 0), k)
    return found.withColumnRenamed("id", "vec_id")


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Common beginnings of conversations, and what reading each of them once would save."""
    return conversation_tree.conversation_tree(turns, conversations)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document, how many passages repeat themselves, the one that does so most, and digests of all and of the text without them.

    The digest of the runs is over lines ``start,length,period``.
    """
    found = documents.select("doc_id", runs.periodic_runs(F.col("text")).alias("found"))
    lines = F.transform("found.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", runs.strongest_run(F.col("found.runs"))).select(
        "doc_id", F.size("found.runs").cast("long").alias("n_runs"), "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
    )
