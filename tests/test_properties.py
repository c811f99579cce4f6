"""Property tests: column functions against plain-Python versions, and invariance checks."""

from __future__ import annotations

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from areastats.functions import ascii_fold, email_provider, year_prefix

ALPHABET = st.sampled_from(list("ab.@ ;AÉñ1º-xß\n"))


def provider_by_hand(text):
    if text is None or "@" not in text:
        return None
    tail = text[text.rindex("@") + 1:]
    if "." not in tail:
        return None
    return tail[: tail.index(".")] or None


def year_by_hand(text):
    if text is None:
        return None
    head = text[:4]
    return int(head) if len(head) == 4 and all(c in "0123456789" for c in head) else None


def fold_by_hand(text):
    return None if text is None else unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=12)), min_size=1, max_size=200))
def test_functions_match_plain_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v string")
    rows = df.select("i", email_provider("v").alias("p"), year_prefix("v").alias("y"), ascii_fold("v").alias("f")).collect()
    got = {r.i: (r.p, r.y, r.f) for r in rows}
    for i, v in enumerate(values):
        assert got[i] == (provider_by_hand(v), year_by_hand(v), fold_by_hand(v)), v


def test_reports_do_not_depend_on_partitioning(spark, sf0001):
    from areastats.plans import reports
    from areastats.plans.model import build_model
    from areastats.sources.tables import Inputs, read_inputs

    inputs = read_inputs(spark, sf0001)
    spread = Inputs(
        school_registry=inputs.school_registry.repartition(13),
        library_registry=inputs.library_registry.repartition(7, "department_id"),
        census_cells=inputs.census_cells.repartition(11),
    )
    for build in (reports.coverage, reports.schools_by_level, reports.top_email_provider):
        a = sorted(build(build_model(spark, inputs)).collect())
        b = sorted(build(build_model(spark, spread)).collect())
        assert a == b


def test_capital_population_adds_up(spark, sf0001):
    """Coverage counts every census person once: its population equals the departments' own totals."""
    from areastats.plans import reports
    from areastats.plans.model import build_model
    from areastats.sources.tables import read_inputs

    model = build_model(spark, read_inputs(spark, sf0001))
    covered = reports.coverage(model).agg(F.sum("population")).first()[0]
    provinces = [r.province_id for r in model.provinces.collect()]
    expected = (
        model.departments.where(F.col("province_id").isin(provinces) & ~F.col("department_id").between(2000, 2999))
        .agg(F.sum("pop_total"))
        .first()[0]
        + model.departments.where(F.col("department_id").between(2001, 2999)).agg(F.sum("pop_total")).first()[0]
    )
    assert covered == expected


RATE = st.one_of(st.none(), st.integers(0, 4).map(float), st.floats(0, 50, allow_nan=False).map(lambda v: round(v, 3)))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["A", "B", "C", None]), RATE, RATE), min_size=1, max_size=60))
def test_rate_correlation_matches_numpy(spark, rows):
    import math

    import numpy as np

    from areastats.plans.reports import rate_correlation

    df = spark.createDataFrame(
        [(p, i, f"d{i}", x, y) for i, (p, x, y) in enumerate(rows)],
        "province string, department_id long, department string, schools_per_1000 double, libraries_per_1000 double",
    )
    got = {(r.scope, r.province): (r.departments, r.correlation) for r in rate_correlation(df).collect()}

    def by_hand(selected):
        pairs = [(x, y) for _, x, y in selected if x is not None and y is not None]
        if len(pairs) < 2:
            return len(pairs), None
        xs, ys = np.array(pairs).T
        if np.all(xs == xs[0]) or np.all(ys == ys[0]):
            return len(pairs), None
        return len(pairs), float(np.corrcoef(xs, ys)[0, 1])

    expected = {("all", None): by_hand(rows)}
    expected.update({("province", p): by_hand([r for r in rows if r[0] == p]) for p in {r[0] for r in rows}})
    assert got.keys() == expected.keys()
    for key, (n, corr) in expected.items():
        assert got[key][0] == n
        if corr is None:
            assert got[key][1] is None
        else:
            assert math.isclose(got[key][1], corr, rel_tol=1e-7, abs_tol=1e-7)
