"""Reports that look ahead or redo the analysis: fits, future demand and recovered codes."""

from __future__ import annotations

import numpy as np

from areastats import queries
from areastats.plans import model
from areastats.plans.reports import library_supply_model
from areastats.plans.rules import DEFAULT_RULES
from areastats.session import output_dir


def test_supply_model_equals_least_squares(spark):
    schema = "schools long, libraries long, population long"
    pick = np.random.default_rng(4)
    rows = [(int(s), int(s // 9 + e), int(p)) for s, e, p in zip(pick.integers(0, 90, 50), pick.integers(0, 4, 50), pick.integers(1, 10**5, 50))]
    found = {r.term: r for r in library_supply_model(spark.createDataFrame([*rows, (5, 5, 0), (5, 5, None)], schema)).collect()}
    s, y, p = np.array(rows, dtype=float).T
    x = np.column_stack([np.ones(50), s, p / 1000])
    fit, rest = np.linalg.lstsq(x, y)[:2]
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rest[0] / 47)
    for i, term in enumerate(("intercept", "schools", "population")):
        assert np.allclose([found[term].coefficient, found[term].std_error], [fit[i], errors[i]]) and found[term].n == 50
        assert np.isclose(found[term].r_squared, 1 - rest[0] / ((y - y.mean()) ** 2).sum())
    for undefined in (rows[:3], [(i, i, 1000 * i + 1000) for i in range(9)], []):
        found = library_supply_model(spark.createDataFrame(undefined, schema)).collect()
        assert len(found) == 3 and all(r.coefficient is None and r.std_error is None and r.r_squared is None for r in found)


def test_future_demand_counts_those_who_grow_into_the_ages(spark, sf0001):
    bands = DEFAULT_RULES.in_years(5).bands
    assert bands["pop_primary"] == (1, 7) and bands["pop_secondary"] == (8, 13)
    rows = queries.future_school_demand(spark, sf0001).collect()
    points = {(r.level, r.department_id): r for r in queries.supply_vs_population(spark, sf0001).collect() if r.level != "kindergarten"}
    assert len(rows) == len(points) and any(r.future_population for r in rows)
    for r in rows:
        assert (r.population, r.schools) == (points[r.level, r.department_id].population, points[r.level, r.department_id].schools)
        assert r.schools_needed == (r.schools * r.future_population / r.population if r.population else None)


def test_recovered_codes_add_to_the_counts(spark, sf0001, monkeypatch):
    build, built = model.build_departments, []
    monkeypatch.setattr(model, "build_departments", lambda *given: built.append(1) or build(*given))
    rows = queries.recovered_area_analysis(spark, sf0001).collect()
    # Both analyses share the areas, which come from the census and the given schools.
    assert len(built) == 1
    before = {r.department_id: r for r in queries.coverage(spark, sf0001).collect()}
    assert len(rows) == len(before)
    assert all((r.schools_before, r.libraries_before) == (before[r.department_id].schools, before[r.department_id].libraries) for r in rows)
    assert all(r.schools >= r.schools_before and r.libraries >= r.libraries_before for r in rows if r.department_id != 2000)
    changed = spark.read.parquet(output_dir(spark, "recovered_run", "changed_rows"))
    matched = queries.recover_department_codes(spark, sf0001).where("status = 'matched'")
    assert changed.distinct().count() == matched.select("source", "record_id", "registry_code", "department_id").distinct().count() > 0
