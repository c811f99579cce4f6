"""Plan checks: no pair-producing joins, no Python in table queries, filters reach the scans."""

from __future__ import annotations

import pytest

from areastats import queries
from areastats.plans.model import build_schools
from areastats.sources.tables import read_table

# Queries that write tables or decode landed files are checked elsewhere; these only read tables.
READ_ONLY = [
    "audit_department_names", "schools_without_modality", "profile_library_columns", "library_name_mismatch",
    "library_name_mismatch_folded", "school_name_mismatch", "schools_by_level", "libraries_since", "coverage",
    "build_provinces", "build_schools", "build_school_levels", "build_population", "build_departments",
    "top_email_provider", "libraries_by_province", "supply_vs_population", "school_distribution",
    "rates_per_thousand", "coverage_capital_counted_twice", "schools_by_level_first_flag", "dedupe_school_registry",
    "census_sections", "census_section_footers", "reconcile_commune_codes", "census_total_mismatch",
    "unplaced_registry_rows", "departments_without_population", "rate_correlation",
]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_pair_joins_or_row_python(spark, sf0001, name):
    plan = executed_plan(getattr(queries, name)(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan


def test_school_filters_reach_the_scan(spark, sf0001):
    plan = executed_plan(build_schools(read_table(spark, sf0001, "school_registry")))
    assert "PushedFilters: [IsNotNull(regular), EqualTo(regular,1)" in plan
    assert "ReadSchema: struct<school_id:bigint,department_id:bigint,department:string,regular:int" in plan


def test_registry_rows_meet_a_broadcast_department_dimension(spark, sf0001):
    plan = executed_plan(queries.school_name_mismatch(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_departments_without_population_reasons(spark):
    from areastats.plans.checks import departments_without_population

    rows = [
        (1001, "Usable", 1, 10, 20, 30, 100),
        (1002, "No total", 1, 10, 20, 30, None),
        (1003, "Zero total", 1, 0, 0, 0, 0),
        (1004, "Only adults", 1, 0, 0, 0, 500),
        (1005, "Bands missing", 1, None, None, None, 40),
        (1006, "One band", 1, None, 7, None, 7),
        (None, None, None, None, None, None, None),
    ]
    schema = (
        "department_id bigint, department string, province_id bigint, pop_kindergarten bigint, "
        "pop_primary bigint, pop_secondary bigint, pop_total bigint"
    )
    found = {
        r.department: (r.reason, r.school_age_population)
        for r in departments_without_population(spark.createDataFrame(rows, schema)).collect()
    }
    assert found == {
        "No total": ("missing_total", 60),
        "Zero total": ("zero_total", 0),
        "Only adults": ("no_school_age_rows", 0),
        "Bands missing": ("no_school_age_rows", 0),
        None: ("missing_total", 0),
    }


def test_rate_correlation_matches_brute_force(spark):
    import math

    import numpy as np

    from areastats.plans.reports import rate_correlation

    rows = [
        ("A", 1, "a1", 1.0, 2.0), ("A", 2, "a2", 2.0, 3.5), ("A", 3, "a3", 3.0, 3.0), ("A", 4, "a4", 4.0, 9.0),
        ("B", 5, "b1", 5.0, 1.0),
        ("C", 6, "c1", 2.0, 1.0), ("C", 7, "c2", 2.0, 4.0),
        (None, 8, "n1", 1.5, 0.5), (None, 9, "n2", 0.5, 2.5), (None, 10, "n3", 3.5, 3.5),
        ("D", 11, "d1", None, 1.0), ("D", 12, "d2", 1.0, 2.0), ("D", 13, "d3", 2.0, 1.0),
    ]
    schema = "province string, department_id bigint, department string, schools_per_1000 double, libraries_per_1000 double"
    got = {(r.scope, r.province): (r.departments, r.correlation)
           for r in rate_correlation(spark.createDataFrame(rows, schema)).collect()}

    def brute(sel):
        pairs = [(x, y) for x, y in sel if x is not None and y is not None]
        if len(pairs) < 2:
            return len(pairs), None
        xs, ys = np.array(pairs).T
        if xs.std() == 0 or ys.std() == 0:
            return len(pairs), None
        return len(pairs), float(np.corrcoef(xs, ys)[0, 1])

    expected = {("all", None): brute([(r[3], r[4]) for r in rows])}
    for p in {r[0] for r in rows}:
        expected[("province", p)] = brute([(r[3], r[4]) for r in rows if r[0] == p])
    assert got.keys() == expected.keys()
    for key, (n, corr) in expected.items():
        assert got[key][0] == n, key
        if corr is None:
            assert got[key][1] is None, key
        else:
            assert math.isclose(got[key][1], corr, rel_tol=1e-9), key
