"""Reference SQL for the queries, in the DuckDB dialect.

Each file states what one query returns, written from the definitions of the
model rather than from the DataFrame code, over the input tables registered
as views under their own names (``school_registry``, ``library_registry``,
``census_cells``).  Tests run it in DuckDB and compare the results with the
Spark queries.  ``model_tables.sql`` holds the shared common table
expressions; queries that are whole jobs are assembled from the others.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

CHECKS = (
    "audit_department_names",
    "schools_without_modality",
    "profile_library_columns",
    "library_name_mismatch",
    "school_name_mismatch",
)
MODEL_TABLES = ("provinces", "departments", "libraries", "schools", "levels", "school_levels")
REPORTS = (
    "schools_by_level",
    "libraries_since",
    "coverage",
    "top_email_provider",
    "libraries_by_province",
    "supply_vs_population",
    "school_distribution",
    "rates_per_thousand",
)


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip()


def _counts(parts: dict[str, str], name_col: str, count_col: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS \"{name_col}\", (SELECT count(*) FROM ({body}))::BIGINT AS {count_col}"
        for name, body in parts.items()
    )


def query_bodies() -> dict[str, str]:
    """Each query's SELECT over the model's common table expressions."""
    plain = [
        "audit_department_names", "schools_without_modality", "profile_library_columns",
        "library_name_mismatch", "library_name_mismatch_folded", "school_name_mismatch",
        "libraries_since", "top_email_provider", "libraries_by_province", "school_distribution",
        "build_libraries", "build_provinces", "build_schools", "build_school_levels",
        "build_population", "build_departments", "dedupe_school_registry",
        "census_sections", "census_section_footers", "reconcile_commune_codes",
        "census_total_mismatch", "unplaced_registry_rows", "departments_without_population",
        "libraries_in_schools", "recover_department_codes",
        "email_provider_ranking", "newest_libraries", "library_spread",
    ]
    bodies = {name: _read(name) for name in plain}
    by_level = _read("schools_by_level")
    bodies["schools_by_level"] = by_level.format(school_levels="school_levels")
    bodies["schools_by_level_first_flag"] = by_level.format(school_levels="school_levels_first_flag")
    cov = _read("coverage")
    bodies["coverage"] = cov.format(capital_from=2001)
    bodies["coverage_capital_counted_twice"] = cov.format(capital_from=2000)
    bodies["area_totals"] = _read("area_totals").format(coverage=bodies["coverage"])
    mismatches = {name: bodies[name] for name in ("library_name_mismatch", "school_name_mismatch")}
    bodies["department_name_suggestions"] = _read("department_name_suggestions").format(**mismatches)
    rates = _read("rates_per_thousand")
    bodies["rates_per_thousand"] = rates.format(coverage=bodies["coverage"])
    bodies["rates_per_thousand_capital_counted_twice"] = rates.format(coverage=bodies["coverage_capital_counted_twice"])
    bodies["rate_correlation"] = _read("rate_correlation").format(rates=bodies["rates_per_thousand"])
    bodies["supply_vs_population"] = _read("supply_vs_population").format(schools_by_level=bodies["schools_by_level"])
    levels = "SELECT * FROM (VALUES (0, 'kindergarten'), (1, 'primary'), (2, 'secondary')) AS t(level_id, level)"
    model = {name: (levels if name == "levels" else f"SELECT * FROM {name}") for name in MODEL_TABLES}
    bodies["build_model_tables"] = _counts(model, "table", "rows")
    checks = {name: bodies[name] for name in CHECKS}
    bodies["registry_quality_report"] = _counts(checks, "check", "findings")
    outputs = {**model, **checks, "registry_quality_report": bodies["registry_quality_report"]}
    outputs.update({name: bodies[name] for name in REPORTS})
    bodies["area_analysis_run"] = _counts(outputs, "output", "rows")
    return bodies


def reference_sql() -> dict[str, str]:
    """Complete DuckDB statements, one per query."""
    prefix = "WITH\n" + _read("model_tables") + "\n"
    return {name: prefix + body for name, body in query_bodies().items()}
