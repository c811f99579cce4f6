"""Whole jobs write their outputs, report stored row counts and can be rerun."""

from __future__ import annotations

import tempfile

from areastats.plans import jobs
from areastats.plans.sql import reference_sql
from areastats.sources.tables import read_inputs
from tests.conftest import assert_same_rows, duckdb_rows

SQL = reference_sql()


def test_build_model_tables_counts_and_rerun(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inputs = read_inputs(spark, sf0001)
    first, model = jobs.build_model_tables(spark, inputs, out)
    expected = duckdb_rows(sf0001, SQL["build_model_tables"])
    assert_same_rows(first.collect(), expected)
    again, _ = jobs.build_model_tables(spark, inputs, out)
    assert_same_rows(again.collect(), expected)
    assert sorted(model.departments.columns) == sorted(
        ["department_id", "department", "province_id", "pop_kindergarten", "pop_primary", "pop_secondary", "pop_total"]
    )


def test_registry_quality_report(spark, odd):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    summary, written = jobs.registry_quality_report(spark, read_inputs(spark, odd), out)
    assert_same_rows(summary.collect(), duckdb_rows(odd, SQL["registry_quality_report"]))
    assert set(written) >= {"audit_department_names", "library_name_mismatch", "registry_quality_report"}


def test_area_analysis_run(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    summary = jobs.area_analysis_run(spark, read_inputs(spark, sf0001), out)
    assert_same_rows(summary.collect(), duckdb_rows(sf0001, SQL["area_analysis_run"]))
    stored = spark.read.parquet(f"{out}/reports/coverage")
    assert_same_rows(stored.collect(), duckdb_rows(sf0001, SQL["coverage"]))
