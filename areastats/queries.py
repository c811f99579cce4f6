"""Named queries: each takes a session and the folder holding the input tables.

These are the entry points a scheduler or notebook calls.  Each reads the
tables it needs from ``data_dir`` and returns a DataFrame; queries that are
whole jobs also write their outputs under the session's output folder (see
``areastats.session.output_dir``) before returning a summary.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.operators.audits import column_dependencies
from areastats.plans import census, checks, jobs, landed, matching, reports
from areastats.plans import model as m
from areastats.plans.rules import DEFAULT_RULES, first_flag_rules
from areastats.session import output_dir, publish, stored
from areastats.sources.tables import Inputs, read_inputs, read_table, table_path


def _model(spark: SparkSession, data_dir: str, rules=DEFAULT_RULES) -> m.Model:
    return m.build_model(spark, read_inputs(spark, data_dir), rules)


# ---------------------------------------------------------------- cleaning


def build_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular schools offering at least one level: distinct (school, department code, name)."""
    return publish(m.build_schools(read_table(spark, data_dir, "school_registry")), "tables", "schools")


def build_school_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge from kept schools to the levels they offer."""
    return publish(m.build_school_levels(read_table(spark, data_dir, "school_registry")), "tables", "school_levels")


def build_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per library registry row with a dense id, e-mail provider and founding year."""
    return publish(m.build_libraries(read_table(spark, data_dir, "library_registry")), "tables", "libraries")


def build_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province dimension: the first name seen for each province code."""
    return publish(m.build_provinces(read_table(spark, data_dir, "library_registry")), "tables", "provinces")


def build_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """One population row per census section with age-band sums and the printed total."""
    return m.build_population(read_table(spark, data_dir, "census_cells"))


def build_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conformed department dimension."""
    model = m.build_model(spark, read_inputs(spark, data_dir), store_dimension=False)
    return publish(model.departments, "tables", "departments")


def dedupe_school_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """School registry without exact repeated rows."""
    return read_table(spark, data_dir, "school_registry").distinct()


# ---------------------------------------------------------------- census views


def census_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census rows tagged with their section code, name and offset."""
    return census.census_sections(read_table(spark, data_dir, "census_cells"))


def census_section_footers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per census section: printed total row, its value and the detail rows before it."""
    return census.census_section_footers(read_table(spark, data_dir, "census_cells"))


def census_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census sections whose printed total is missing or differs from the sum of their ages."""
    return census.census_total_mismatch(read_table(spark, data_dir, "census_cells"))


def reconcile_commune_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each of the capital's census communes was recoded to a registry code."""
    inputs = read_inputs(spark, data_dir)
    return census.reconcile_commune_codes(
        m.build_population(inputs.census_cells), m.build_schools(inputs.school_registry)
    )


def attach_population_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populations attached to departments by position, showing where the orders disagree."""
    inputs = read_inputs(spark, data_dir)
    return census.attach_population_by_position(inputs.census_cells, m.build_schools(inputs.school_registry))


# ---------------------------------------------------------------- audits


def audit_department_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Library department codes carrying more than one name."""
    found = checks.audit_department_names(read_table(spark, data_dir, "library_registry"))
    return publish(found, "tables", "audit_department_names")


def schools_without_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """School registry rows with no modality flag."""
    found = checks.schools_without_modality(read_table(spark, data_dir, "school_registry"))
    return publish(found, "tables", "schools_without_modality")


def profile_library_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of the library registry's category and status."""
    return checks.profile_library_columns(read_table(spark, data_dir, "library_registry"))


def library_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Library rows whose department name differs from the conformed name, ignoring case."""
    model = _model(spark, data_dir)
    return checks.library_name_mismatch(read_table(spark, data_dir, "library_registry"), model.departments)


def library_name_mismatch_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """As library_name_mismatch, both names folded to ASCII first."""
    model = _model(spark, data_dir)
    return checks.library_name_mismatch(read_table(spark, data_dir, "library_registry"), model.departments, fold=True)


def school_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned school rows whose department name differs from the conformed name, ignoring case."""
    model = _model(spark, data_dir)
    return checks.school_name_mismatch(model.schools, model.departments)


def unplaced_registry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """School and library rows whose department code matches no conformed department."""
    model = _model(spark, data_dir)
    return checks.unplaced_registry_rows(read_table(spark, data_dir, "library_registry"), model.schools, model.departments)


def departments_without_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed departments with no usable census total or no school-age rows."""
    return checks.departments_without_population(_model(spark, data_dir).departments)


def department_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest known name for each department name that disagrees with its code."""
    model = _model(spark, data_dir)
    return matching.department_name_suggestions(
        checks.library_name_mismatch(read_table(spark, data_dir, "library_registry"), model.departments),
        checks.school_name_mismatch(model.schools, model.departments),
        model.departments,
    )


def recover_department_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows with a missing or unknown department code, and the code their names point to."""
    inputs = read_inputs(spark, data_dir)
    return matching.recover_department_codes(
        inputs.library_registry, inputs.school_registry, _model(spark, data_dir).departments
    )


def libraries_in_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Libraries at the address of a school of the same department."""
    return matching.libraries_in_schools(
        read_table(spark, data_dir, "library_registry"), read_table(spark, data_dir, "school_registry")
    )


def libraries_sharing_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of library rows with an e-mail address, phone number or web address in common."""
    return matching.libraries_sharing_contacts(read_table(spark, data_dir, "library_registry"))


def library_column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the library registry determine which others, for all but a few rows."""
    return column_dependencies(read_table(spark, data_dir, "library_registry"))


def registry_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province, how recently its school records changed and the share that is stale."""
    return checks.registry_freshness(read_table(spark, data_dir, "school_registry"))


# ---------------------------------------------------------------- reports


def schools_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, schools at each level beside the population of that level's ages."""
    return reports.schools_by_level(_model(spark, data_dir))


def schools_by_level_first_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """schools_by_level with only the plain secondary flag making a school secondary."""
    rules = first_flag_rules()
    return reports.schools_by_level(_model(spark, data_dir, rules), rules)


def libraries_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, libraries founded in or after 1950."""
    return reports.libraries_since(_model(spark, data_dir))


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, distinct schools, libraries and population; the capital as one row."""
    return reports.coverage(_model(spark, data_dir))


def area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools, libraries and population of every department, province and the country."""
    return reports.area_totals(_model(spark, data_dir))


def coverage_capital_counted_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """coverage with the capital's population summed over its total row and its communes."""
    return reports.coverage(_model(spark, data_dir), capital_population="all")


def top_email_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, the e-mail provider used by the most libraries."""
    return reports.top_email_provider(_model(spark, data_dir))


def email_provider_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, the three e-mail providers that most libraries use, with their shares."""
    return reports.email_provider_ranking(_model(spark, data_dir))


def newest_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, the three libraries founded last."""
    return reports.newest_libraries(_model(spark, data_dir), read_table(spark, data_dir, "library_registry"))


def library_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, how many localities, addresses and e-mail providers its libraries have."""
    return reports.library_spread(_model(spark, data_dir), read_table(spark, data_dir, "library_registry"))


def libraries_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Library count per province, through the library's department."""
    return reports.libraries_by_province(_model(spark, data_dir))


def supply_vs_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """schools_by_level as (population, schools) points, one series per level."""
    return reports.supply_vs_population(reports.schools_by_level(_model(spark, data_dir), ordered=False))


def school_supply_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department and level, schools above or below what the country's average rate would give its children."""
    return reports.school_supply_gaps(supply_vs_population(spark, data_dir))


def future_school_demand(spark: SparkSession, data_dir: str, years: int = 5) -> DataFrame:
    """Per department, people of primary and secondary age in ``years`` and the schools that would keep today's ratio."""
    coming = _model(spark, data_dir, DEFAULT_RULES.in_years(years)).departments
    return reports.future_school_demand(supply_vs_population(spark, data_dir), coming)


def library_supply_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a department's libraries depend on its schools and its population."""
    return reports.library_supply_model(reports.coverage(_model(spark, data_dir), ordered=False))


def school_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province, box statistics of schools per department."""
    return reports.school_distribution(_model(spark, data_dir))


def rates_per_thousand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools and libraries per 1,000 people."""
    return reports.rates_per_thousand(reports.coverage(_model(spark, data_dir), ordered=False))


def rate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of schools and libraries per 1,000 people across departments, per province and overall."""
    return reports.rate_correlation(reports.rates_per_thousand(reports.coverage(_model(spark, data_dir), ordered=False)))


def rates_per_thousand_capital_counted_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates over coverage_capital_counted_twice, with the capital's doubled population."""
    return reports.rates_per_thousand(reports.coverage(_model(spark, data_dir), capital_population="all", ordered=False))


# ---------------------------------------------------------------- whole jobs


def build_model_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six model tables; (table, rows) per table."""
    summary, _ = jobs.build_model_tables(spark, read_inputs(spark, data_dir), output_dir(spark, "model"))
    return summary


def registry_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every registry check's findings; (check, findings) per check."""
    summary, _ = jobs.registry_quality_report(spark, read_inputs(spark, data_dir), output_dir(spark, "audits"))
    return summary


def area_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model, audits and reports, each written once; (output, rows) per output."""
    return jobs.area_analysis_run(spark, read_inputs(spark, data_dir), output_dir(spark, "run"))


def recovered_area_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis redone with department codes recovered from names; coverage before and after."""
    return jobs.recovered_area_analysis(spark, read_inputs(spark, data_dir), output_dir(spark, "recovered_run"))


# ---------------------------------------------------------------- landed files

# The decoded workbooks of the last listing, by application, folder and state of the files.
_decoded: dict[tuple, DataFrame] = {}
