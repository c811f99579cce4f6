"""A small hand-computed study: registries and census to model tables and reports.

All rows are invented for the test.  The expected values were worked out by
hand from the definitions of each table and report.
"""

from __future__ import annotations

import pytest

from areastats.plans import checks, reports
from areastats.plans import model as m
from areastats.plans.rules import first_flag_rules
from areastats.sources.tables import CENSUS_CELLS, LIBRARY_REGISTRY, SCHOOL_REGISTRY, Inputs

CAPITAL = "Ciudad Autónoma de Buenos Aires"

LIBRARIES = [
    # row_no, province_id, province, department_id, department, email, founded
    (0, 2, CAPITAL, 2000, "CABA", "a@alfa.example", "1949-12-31"),
    (1, 2, CAPITAL, 2000, "Capital", "b@alfa.example", "1950-01-01"),
    (2, 2, "Capital Federal", 2000, "CABA", "c@beta.example", None),
    (3, 6, "Buenos Aires", 6007, "Colón", "d@beta.example", "1980-05-05"),
    (4, 6, "Buenos Aires", 6007, "Colón", "e@alfa.example", "2001-01-01"),
    (5, 94, "Tierra del Fuego", 94014, "USHUAIA", None, "1926-06-01"),
]

SCHOOLS = [
    # school_id, department_id, department, regular, special, adult, kindergarten, primary, secondary, technical
    (1, 2101, "Comuna 1", 1, None, None, 1, 1, None, None),
    (2, 2101, "Comuna 1", 1, None, None, None, None, None, 1),
    (3, 2102, "Comuna 2", 1, None, None, None, None, 1, 1),
    (4, 6007, "COLON", 1, None, None, None, 1, 1, None),
    (5, 6007, "COLON", 1, None, None, None, None, None, None),
    (6, 6007, "COLON", None, 1, None, None, 1, None, None),
    (7, 6014, "Sur", None, None, None, None, None, None, None),
    (8, 94014, "Ushuaia", 1, None, None, 1, None, None, None),
    (9, 94028, "Antártida Argentina", 1, None, None, None, 1, None, None),
    (10, 94007, "Río Grande", 1, None, None, None, 1, None, None),
]

SECTIONS = [
    ("AREA # 02007", "Comuna 1", {0: 5, 1: 10, 5: 10, 6: 30, 12: 5, 13: 15, 18: 5, 19: 20}, 100),
    ("AREA # 02014", "Comuna 2", {3: 40, 15: 60, 40: 200}, 300),
    ("AREA # 06007", "Colón", {2: 50, 8: 150, 14: 100, 70: 200}, 500),
    ("AREA # 06014", "Sur", {30: 40}, 50),
    ("AREA # 94008", "Río Grande", {7: 200}, 200),
    ("AREA # 94015", "Ushuaia", {4: 250}, 250),
]


def census_rows():
    rows = [(None, "Cuadro"), (None, None)]
    for marker, name, ages, total in SECTIONS:
        rows += [(marker, name), (None, None), ("Edad", "Casos")]
        rows += [(str(age), str(people)) for age, people in ages.items()]
        rows += [("Total", str(total)), (None, None)]
    rows += [("Summary", None), ("4", "9999"), ("Total", "9999")]
    return [("golden.xlsX", i, label, value) for i, (label, value) in enumerate(rows)]


@pytest.fixture(scope="module")
def inputs(spark):
    libraries = spark.createDataFrame(
        [(r, p, pn, d, dn, None, None, None, None, e, None, None, None, f, None, None) for r, p, pn, d, dn, e, f in LIBRARIES],
        LIBRARY_REGISTRY,
    )
    schools = spark.createDataFrame(
        [(s, "P", d, dn, "n", "Estatal", "a", None, *flags, None) for s, d, dn, *flags in SCHOOLS], SCHOOL_REGISTRY
    )
    census = spark.createDataFrame(census_rows(), CENSUS_CELLS)
    return Inputs(school_registry=schools, library_registry=libraries, census_cells=census)


@pytest.fixture(scope="module")
def model(spark, inputs):
    return m.build_model(spark, inputs)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_departments(model):
    got = rows(model.departments, "department_id", "department", "province_id",
               "pop_kindergarten", "pop_primary", "pop_secondary", "pop_total")
    assert got == [
        (2000, "CABA", 2, 60, 35, 80, 400),
        (2101, "Comuna 1", 2, 20, 35, 20, 100),
        (2102, "Comuna 2", 2, 40, 0, 60, 300),
        (6007, "Colon", 6, 50, 150, 100, 500),
        (6014, "Sur", 6, 0, 0, 0, 50),
        (94007, "Rio Grande", 94, 0, 200, 0, 200),
        (94014, "Ushuaia", 94, 250, 0, 0, 250),
        (94028, "Antártida Argentina", 94, 0, 0, 0, 0),
    ]


def test_small_tables(model):
    assert rows(model.provinces, "province_id", "province") == [(2, CAPITAL), (6, "Buenos Aires"), (94, "Tierra del Fuego")]
    assert sorted(r.school_id for r in model.schools.collect()) == [1, 2, 3, 4, 8, 9, 10]
    assert rows(model.school_levels, "school_id", "level_id") == [
        (1, 0), (1, 1), (2, 2), (3, 2), (4, 1), (4, 2), (8, 0), (9, 1), (10, 1)
    ]
    assert rows(model.libraries, "library_id", "email_provider", "founded_year") == [
        (0, "alfa", 1949), (1, "alfa", 1950), (2, "beta", None), (3, "beta", 1980), (4, "alfa", 2001), (5, None, 1926)
    ]


def test_schools_by_level(model):
    got = rows(reports.schools_by_level(model), "department", "kindergartens", "pop_kindergarten",
               "primaries", "pop_primary", "secondaries", "pop_secondary")
    assert got == [
        ("Antártida Argentina", 0, 0, 1, 0, 0, 0),
        ("Colon", 0, 50, 1, 150, 1, 100),
        ("Comuna 1", 1, 20, 1, 35, 1, 20),
        ("Comuna 2", 0, 40, 0, 0, 1, 60),
        ("Rio Grande", 0, 0, 1, 200, 0, 0),
        ("Sur", 0, 0, 0, 0, 0, 0),
        ("Ushuaia", 1, 250, 0, 0, 0, 0),
    ]
    assert reports.supply_vs_population(reports.schools_by_level(model)).count() == 21


def test_first_flag_rules_lose_technical_only_secondaries(spark, inputs):
    rules = first_flag_rules()
    got = {r.department: r.secondaries for r in reports.schools_by_level(m.build_model(spark, inputs, rules), rules).collect()}
    assert got["Comuna 1"] == 0 and got["Comuna 2"] == 1 and got["Colon"] == 1


def test_coverage_and_rates(model):
    cov = reports.coverage(model)
    assert rows(cov, "department", "schools", "libraries", "population") == [
        ("Antártida Argentina", 1, 0, 0),
        ("CABA", 3, 3, 400),
        ("Colon", 1, 2, 500),
        ("Rio Grande", 1, 0, 200),
        ("Sur", 0, 0, 50),
        ("Ushuaia", 1, 1, 250),
    ]
    assert [r.department for r in cov.collect()][:2] == ["CABA", "Colon"]
    assert rows(reports.rates_per_thousand(cov), "department", "schools_per_1000", "libraries_per_1000") == [
        ("CABA", 7.5, 7.5), ("Colon", 2.0, 4.0), ("Rio Grande", 5.0, 0.0), ("Sur", 0.0, 0.0), ("Ushuaia", 4.0, 4.0)
    ]
    compat = reports.coverage(model, capital_population="all")
    assert {r.department: r.population for r in compat.collect()}["CABA"] == 800
    compat_rates = {r.department: r.schools_per_1000 for r in reports.rates_per_thousand(compat).collect()}
    assert compat_rates["CABA"] == 3.75


def test_library_reports(model):
    assert rows(reports.libraries_since(model), "department", "libraries") == [
        ("Antártida Argentina", 0), ("CABA", 1), ("Colon", 2), ("Rio Grande", 0), ("Sur", 0), ("Ushuaia", 0)
    ]
    assert rows(reports.top_email_provider(model), "department", "email_provider") == [("CABA", "alfa"), ("Colon", "alfa")]
    assert rows(reports.libraries_by_province(model), "province", "libraries") == [
        ("Buenos Aires", 2), (CAPITAL, 3), ("Tierra del Fuego", 1)
    ]


def test_school_distribution(model):
    got = {r.label: r for r in reports.school_distribution(model).collect()}
    caba = got["CABA"]
    assert (caba.n, caba.q1, caba.median, caba.q3, caba.whisker_low, caba.whisker_high, caba.outliers) == (
        2, 1.25, 1.5, 1.75, 1.0, 2.0, []
    )
    assert (got["Buenos Aires"].n, got["Buenos Aires"].median) == (1, 1.0)
    assert (got["TDF"].n, got["TDF"].median) == (3, 1.0)


def test_audits(model, inputs):
    names = checks.audit_department_names(inputs.library_registry).collect()
    assert [(r.department_id, r.departments) for r in names] == [(2000, ["CABA", "Capital"])]
    assert [r.school_id for r in checks.schools_without_modality(inputs.school_registry).collect()] == [7]
    mismatch = checks.library_name_mismatch(inputs.library_registry, model.departments)
    assert sorted(r.row_no for r in mismatch.collect()) == [1, 3, 4]
    folded = checks.library_name_mismatch(inputs.library_registry, model.departments, fold=True)
    assert [r.row_no for r in folded.collect()] == [1]
    schools = checks.school_name_mismatch(model.schools, model.departments)
    assert [r.school_id for r in schools.collect()] == [10]


def test_section_order_does_not_move_populations(spark):
    """Sections printed out of code order keep their own measures."""
    reordered = census_rows()
    # Re-lay the sections in reverse order, each kept intact.
    blocks, current = [], []
    for _, _, label, value in reordered[2:-3]:
        if label and label.startswith("AREA") and current:
            blocks.append(current)
            current = []
        current.append((label, value))
    blocks.append(current)
    laid = [row for block in reversed(blocks) for row in block]
    cells = spark.createDataFrame([("r.xlsx", i, lbl, val) for i, (lbl, val) in enumerate(laid)], CENSUS_CELLS)
    population = {r.department_id: r.pop_total for r in m.build_population(cells).collect()}
    assert population == {2007: 100, 2014: 300, 6007: 500, 6014: 50, 94008: 200, 94015: 250}


@pytest.mark.parametrize("bucket_rows", [1, 5, 64])
def test_population_does_not_depend_on_slicing(spark, inputs, bucket_rows):
    from dataclasses import replace

    from areastats.plans.rules import DEFAULT_RULES

    sliced = replace(DEFAULT_RULES, section_bucket_rows=bucket_rows)
    assert sorted(m.build_population(inputs.census_cells, sliced).collect()) == sorted(
        m.build_population(inputs.census_cells).collect()
    )


def test_attach_by_position_aligned(spark, inputs):
    from areastats.plans import census

    got = census.attach_population_by_position(inputs.census_cells, m.build_schools(inputs.school_registry)).collect()
    got = sorted((r.ordinal, r.department_id, r.section_code, r.pop_total, r.names_agree) for r in got)
    assert got == [
        (0, 2101, 2007, 100, True),
        (1, 2102, 2014, 300, True),
        (2, 6007, 6007, 500, True),
        (3, 6014, 6014, 50, True),
        (4, 94008, 94008, 200, True),
        (5, 94015, 94015, 250, True),
    ]


def test_attach_by_position_shifts_when_a_commune_has_no_school(spark, inputs):
    """A commune without a matching school drops out of the list and every later population shifts."""
    from pyspark.sql import functions as F

    from areastats.plans import census

    schools = m.build_schools(inputs.school_registry.where(F.col("department") != "Comuna 1"))
    got = sorted(
        (r.ordinal, r.department, r.section_department, r.names_agree)
        for r in census.attach_population_by_position(inputs.census_cells, schools).collect()
    )
    assert got[0] == (0, "Comuna 2", "Comuna 1", False)
    assert got[-1] == (5, None, "Ushuaia", False)
