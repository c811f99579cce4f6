"""The stages of the corpus pipeline on small made-up tables with known survivors, and the rows that train its models."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from areastats.llm import queries

from .conftest import make_text

GOOD, JUNK = range(300), range(300, 500)


def _junk(i: int) -> str:
    return "\n".join(" ".join(word + "###" for word in line.split()) for line in make_text(i).split("\n"))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Good texts and junk, all labelled; 1000 is a copy of the first text and 1001 ends in half of the second."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: make_text(i) for i in GOOD} | {i: _junk(i) for i in JUNK}
    texts |= {1000: texts[0], 1001: make_text(5000) + "\n" + "\n".join(texts[1].split("\n")[5:])}
    rows = [(i, t, "en" if i % 2 else "de", f"src{i % 3}", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i in GOOD), int(i in JUNK)) for i in [*GOOD, *JUNK]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def _ids(df) -> set[int]:
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_held_out_documents_never_train(spark, folder, docs):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    texts = {r.text: r.doc_id for r in docs.where("doc_id < 500").collect()}
    used = {texts[r.text] for r in queries.labelled_examples(docs, labels, "quality").collect()}
    assert used == {i for i in [*GOOD, *JUNK] if zlib.crc32(str(i).encode()) % 4 != 2}


def test_scores_of_held_out_documents(spark, folder, docs):
    for r in queries.quality_scores(spark, folder).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert r.predicted == (r.score >= 0.7) == (r.doc_id not in JUNK)


def test_rejected_documents_go(spark, folder, docs):
    kept = corpus_pipeline.keep_good(spark, docs, folder)
    assert kept.columns == docs.columns and _ids(kept) == {*GOOD, 1000, 1001}


def test_repeated_passages_go(spark, folder, docs):
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, folder)
    assert cut.columns == docs.columns and _ids(cut) == {*GOOD, *JUNK, 1001}
    assert {r.doc_id: r.text for r in cut.where("doc_id > 999").collect()} == {1001: make_text(5000)}
    assert cut.where(F.length("text") != F.col("n_chars")).count() == 0


def test_one_of_each_group_stays(spark, folder, docs):
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert kept.columns == docs.columns and _ids(kept) == {*GOOD, *JUNK, 1001}


def test_the_mix_takes_its_share_of_whole_documents(spark, folder, docs):
    mixed = corpus_pipeline.mix(spark, docs, folder)
    assert mixed.columns == docs.columns and mixed.exceptAll(docs).count() == 0
    assert 0.85 * docs.count() < mixed.count() <= 0.9 * docs.count()


def test_the_whole_run_packs_what_the_stages_keep(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    packed = _ids(pieces)
    assert packed <= {*GOOD, 1001} and len(packed) > 0.8 * len(GOOD)
    ends = pieces.groupBy("sequence_id").agg(F.sum("length").alias("total"), F.max(F.expr("offset + length")).alias("end"))
    assert ends.where("total != end OR total > 2048").count() == 0
