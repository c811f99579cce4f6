"""Whole jobs: the cleaning job, the audit job and the full analysis run.

Each job writes every output once, as Parquet under its own folder, replacing
what an earlier (possibly interrupted) run left there.  Later steps read the
written tables back, which both cuts the lineage and makes reports read the
model exactly as it was stored.  The returned summaries are computed from the
written tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.operators.relational import broadcast_if_bounded
from areastats.plans import checks, matching, reports
from areastats.plans.model import Model, build_model, places_from_tables
from areastats.plans.rules import DEFAULT_RULES, Rules
from areastats.session import stored
from areastats.sources.tables import Inputs


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_tables(tables: Mapping[str, tuple[DataFrame, str]], parallel: int = 4) -> dict[str, DataFrame]:
    """Write independent tables as concurrent Spark jobs; return each stored table by name.

    Small tables leave most executor slots idle, so submitting their jobs
    side by side shortens the wall time without changing any result.
    """
    if parallel <= 1 or len(tables) <= 1:
        return {name: write_table(df, path) for name, (df, path) in tables.items()}
    with ThreadPoolExecutor(max_workers=min(parallel, len(tables))) as pool:
        futures = {name: pool.submit(write_table, df, path) for name, (df, path) in tables.items()}
        return {name: future.result() for name, future in futures.items()}


def _row_counts(spark: SparkSession, written: Mapping[str, str], name_col: str) -> DataFrame:
    """One row per written table: its name and stored row count."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(name_col), "rows")
        for name, path in written.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    # Counted now: a later run may replace the tables while the caller still holds the summary.
    return stored(out.select(name_col, F.col("rows").cast("long").alias("rows")))


def build_model_tables(
    spark: SparkSession, inputs: Inputs, out_dir: str, rules: Rules = DEFAULT_RULES, counted: Inputs | None = None,
    departments: DataFrame | None = None,
) -> tuple[DataFrame, Model]:
    """Write the six model tables; return (table, rows) and the stored model.

    The department dimension is written first; the other tables are
    independent of each other and are written side by side.  ``counted`` may
    give other registries for the schools and libraries, and ``departments``
    the dimension of ``inputs`` if it is built already.
    """
    model = build_model(spark, inputs, rules, store_dimension=False, counted=counted)
    written = {name: f"{out_dir}/{name}" for name in Model.NAMES}
    departments = write_table(model.departments if departments is None else departments, written["departments"])
    tables = {"departments": broadcast_if_bounded(departments, rules.dimension_broadcast_rows)}
    rest = {name: (getattr(model, name), written[name]) for name in Model.NAMES if name != "departments"}
    tables.update(write_tables(rest))
    tables["school_places"] = places_from_tables(tables["schools"], tables["school_levels"], rules)
    return _row_counts(spark, written, "table"), Model(**tables)


def registry_checks(inputs: Inputs, model: Model, rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """Every registry check, by name."""
    return {
        "audit_department_names": checks.audit_department_names(inputs.library_registry),
        "schools_without_modality": checks.schools_without_modality(inputs.school_registry, rules),
        "profile_library_columns": checks.profile_library_columns(inputs.library_registry),
        "library_name_mismatch": checks.library_name_mismatch(inputs.library_registry, model.departments),
        "school_name_mismatch": checks.school_name_mismatch(model.schools, model.departments),
    }


def registry_quality_report(
    spark: SparkSession, inputs: Inputs, out_dir: str, model: Model | None = None, rules: Rules = DEFAULT_RULES
) -> tuple[DataFrame, dict[str, str]]:
    """Write each check's findings and a summary of (check, findings); findings never fail the job."""
    model = model or build_model(spark, inputs, rules)
    found = registry_checks(inputs, model, rules)
    written = {name: f"{out_dir}/checks/{name}" for name in found}
    write_tables({name: (df, written[name]) for name, df in found.items()})
    summary = _row_counts(spark, written, "check").withColumnRenamed("rows", "findings")
    summary_path = f"{out_dir}/registry_quality_report"
    write_table(summary, summary_path)
    return summary, {**written, "registry_quality_report": summary_path}


def area_analysis_run(
    spark: SparkSession, inputs: Inputs, out_dir: str, rules: Rules = DEFAULT_RULES, counted: Inputs | None = None,
    departments: DataFrame | None = None,
) -> DataFrame:
    """Model tables, audits and the eight reports, each written once; (output, rows) per output.

    Reports that build on another report (points from schools by level, rates
    from coverage) read that report as written.
    """
    _, model = build_model_tables(spark, inputs, f"{out_dir}/model", rules, counted, departments)
    written = {name: f"{out_dir}/model/{name}" for name in Model.NAMES}
    _, audit_paths = registry_quality_report(spark, counted or inputs, f"{out_dir}/audits", model, rules)
    written.update(audit_paths)

    def path(name: str) -> str:
        written[name] = f"{out_dir}/reports/{name}"
        return written[name]

    first = write_tables(
        {
            "schools_by_level": (reports.schools_by_level(model, rules), path("schools_by_level")),
            "coverage": (reports.coverage(model, rules), path("coverage")),
            "libraries_since": (reports.libraries_since(model, rules), path("libraries_since")),
            "top_email_provider": (reports.top_email_provider(model), path("top_email_provider")),
            "libraries_by_province": (reports.libraries_by_province(model), path("libraries_by_province")),
            "school_distribution": (reports.school_distribution(model, rules), path("school_distribution")),
        }
    )
    write_tables(
        {
            "supply_vs_population": (
                reports.supply_vs_population(first["schools_by_level"]), path("supply_vs_population")
            ),
            "rates_per_thousand": (reports.rates_per_thousand(first["coverage"]), path("rates_per_thousand")),
        }
    )
    return _row_counts(spark, written, "output")


def recovered_area_analysis(spark: SparkSession, inputs: Inputs, out_dir: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The whole analysis after giving registry rows the department code their names point to.

    Writes both repaired registries, ``changed_rows`` with old and new codes, and
    all that ``area_analysis_run`` writes.  Returns each row of ``coverage`` with
    its counts before and after.
    """
    given = build_model(spark, inputs, rules)
    before = stored(reports.coverage(given, rules, ordered=False))
    recovered = stored(matching.recover_department_codes(inputs.library_registry, inputs.school_registry, given.departments))
    codes = broadcast_if_bounded(stored(matching.codes_by_name(recovered)), rules.dimension_broadcast_rows)
    repaired, changed = {}, []
    for source, name, record_id in (("school", "school_registry", "school_id"), ("library", "library_registry", "row_no")):
        rows = matching.with_recovered_codes(getattr(inputs, name), codes)
        repaired[name] = write_table(rows.drop("old_department_id"), f"{out_dir}/{name}")
        changed.append(rows.where("NOT old_department_id <=> department_id").select(
            F.lit(source).alias("source"), F.col(record_id).alias("record_id"), "old_department_id", "department_id"
        ))
    write_table(changed[0].unionByName(changed[1]), f"{out_dir}/changed_rows")
    area_analysis_run(spark, inputs, f"{out_dir}/run", rules, replace(inputs, **repaired), given.departments)
    after = spark.read.parquet(f"{out_dir}/run/reports/coverage").select("department_id", "schools", "libraries")
    old = [F.col(c).alias(f"{c}_before") for c in ("schools", "libraries")]
    return stored(before.select("province", "department_id", "department", "population", *old).join(after, "department_id").select(
        "province", "department_id", "department", "population", "schools", "schools_before", "libraries", "libraries_before"
    ))
