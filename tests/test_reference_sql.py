"""Every query with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import pytest

from areastats import queries
from areastats.plans.sql import reference_sql
from tests.conftest import assert_same_rows, duckdb_rows

SQL = reference_sql()
# Whole jobs write tables; they are compared in test_jobs.py.
QUERY_NAMES = sorted(n for n in SQL if n not in ("build_model_tables", "registry_quality_report", "area_analysis_run"))


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_matches_reference_sql_sf0001(spark, sf0001, name):
    actual = getattr(queries, name)(spark, sf0001).collect()
    assert_same_rows(actual, duckdb_rows(sf0001, SQL[name]))


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_matches_reference_sql_odd(spark, odd, name):
    actual = getattr(queries, name)(spark, odd).collect()
    assert_same_rows(actual, duckdb_rows(odd, SQL[name]))


@pytest.mark.parametrize("name", ["build_population", "census_section_footers"])
def test_sliced_census_matches_reference_sql(spark, odd, name):
    """Section tagging over small slices of each report gives the same result."""
    from dataclasses import replace

    from areastats.plans import census
    from areastats.plans import model as m
    from areastats.plans.rules import DEFAULT_RULES
    from areastats.sources.tables import read_table

    rules = replace(DEFAULT_RULES, section_bucket_rows=97)
    cells = read_table(spark, odd, "census_cells")
    df = m.build_population(cells, rules) if name == "build_population" else census.census_section_footers(cells, rules)
    assert_same_rows(df.collect(), duckdb_rows(odd, SQL[name]))
