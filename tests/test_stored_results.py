"""Stored tables: results stay readable, reruns replace what a stopped run left, and awkward files lose no record."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from areastats import queries
from areastats.plans import model as m
from areastats.plans import reports
from areastats.session import output_dir, shared_dir
from areastats.sources.tables import Inputs, read_inputs


def test_tables_keep_their_place_and_equal_the_result(spark, sf0001):
    assert output_dir(spark, "tables") == f"{shared_dir(spark)}/areastats/tables"
    for name in ("provinces", "departments", "libraries"):
        rows = getattr(queries, f"build_{name}")(spark, sf0001)
        stored = spark.read.parquet(output_dir(spark, "tables", name))
        assert sorted(map(repr, rows.collect())) == sorted(map(repr, stored.collect()))
    for name in ("audit_department_names", "schools_without_modality"):
        rows = getattr(queries, name)(spark, sf0001)
        assert spark.read.parquet(output_dir(spark, "tables", name)).count() == rows.count()


def test_a_province_without_a_name_stays_in_coverage(spark, sf0001):
    inputs = read_inputs(spark, sf0001)
    known = reports.coverage(m.build_model(spark, inputs))
    unnamed = inputs.library_registry.withColumn("province", F.when(F.col("province_id") != 6, F.col("province")))
    model = m.build_model(spark, Inputs(**{**inputs.__dict__, "library_registry": unnamed}))
    assert sorted(r.department_id for r in reports.coverage(model).collect()) == sorted(r.department_id for r in known.collect())


def test_schools_count_every_level_in_every_department(spark):
    columns = "school_id long, department_id long, regular int, has_kindergarten int, has_primary int, has_secondary int, has_technical int"
    rows = [(1, 6007, 1, 1, None, None, None), (1, 6014, 1, None, 1, None, None), (1, 6014, 1, None, 1, None, None), (2, None, 1, 1, None, None, None)]
    places = m.school_places(spark.createDataFrame(rows, columns)).orderBy("school_id").collect()
    assert [(r.school_id, sorted(r.department_ids), r.level_0, r.level_1, r.level_2) for r in places] == [
        (1, [6007, 6014], True, True, False), (2, [], True, False, False)
    ]


def test_the_school_registry_is_read_once_and_provinces_need_no_sort(spark, sf0001):
    inputs = read_inputs(spark, sf0001)
    model = m.build_model(spark, inputs)
    plan = reports.schools_by_level(model, ordered=False)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("has_kindergarten:int") == 1
    lines = m.build_provinces(inputs.library_registry)._jdf.queryExecution().executedPlan().toString().split("\n")
    first = max(i for i, line in enumerate(lines) if "Aggregate" in line)
    assert "HashAggregate" in lines[first] and not any("Sort " in line for line in lines[first:])


def test_supply_gaps_sum_to_zero(spark, sf0001):
    gaps = queries.school_supply_gaps(spark, sf0001).groupBy("level").agg(F.sum("gap").alias("g"), F.count("*").alias("n"))
    assert all(abs(r.g) < 1e-6 and r.n > 0 for r in gaps.collect())


def test_registry_freshness(spark):
    rows = [("A", dt.datetime(2019, 1, 1)), ("A", dt.datetime(2021, 1, 1)), ("A", None), (None, None)]
    from areastats.plans.checks import registry_freshness

    found = registry_freshness(spark.createDataFrame(rows, "province string, updated_at timestamp")).collect()
    assert {r.province: (r.oldest, r.newest, r.stale_share) for r in found} == {
        "A": (dt.datetime(2019, 1, 1), dt.datetime(2021, 1, 1), 0.5), None: (None, None, None)
    }
