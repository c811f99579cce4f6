"""Registry quality checks.

Each check returns its findings as rows; ``registry_quality_report`` in
``areastats.plans.jobs`` writes them and counts them without failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from areastats.operators.audits import (
    audit_all_missing,
    audit_dependency,
    audit_distinct_values,
    audit_name_mismatch,
)
from areastats.plans.rules import DEFAULT_RULES, Rules


def audit_department_names(library_registry: DataFrame) -> DataFrame:
    """Department codes of the library registry that carry more than one name."""
    return audit_dependency(library_registry, "department_id", "department", alias="departments")


def schools_without_modality(school_registry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """School registry rows with none of the modality flags set."""
    return audit_all_missing(school_registry, rules.modality_flags)


def profile_library_columns(library_registry: DataFrame, columns=("category", "status")) -> DataFrame:
    """Distinct stored values of the library registry's categorical columns."""
    return audit_distinct_values(library_registry, columns)


def library_name_mismatch(library_registry: DataFrame, departments: DataFrame, fold: bool = False) -> DataFrame:
    """Library rows whose department name differs, ignoring case, from the conformed name."""
    return audit_name_mismatch(
        library_registry, departments, "department_id", "department", "department", keep=["row_no"], fold=fold
    )


def school_name_mismatch(schools: DataFrame, departments: DataFrame) -> DataFrame:
    """Cleaned school rows whose department name differs, ignoring case, from the conformed name."""
    return audit_name_mismatch(schools, departments, "department_id", "department", "department", keep=["school_id"])


def unplaced_registry_rows(library_registry: DataFrame, schools: DataFrame, departments: DataFrame) -> DataFrame:
    """Cleaned school rows and library rows whose department code is missing or unknown.

    Reports count facts through the conformed departments, so these rows are
    counted nowhere; listing them shows what the reconciliation still misses.
    Output: source ('school' or 'library'), record_id (school_id or row_no),
    department_id, department.
    """
    from pyspark.sql import functions as F

    known = departments.select("department_id").distinct()
    facts = schools.select(
        F.lit("school").alias("source"), F.col("school_id").alias("record_id"), "department_id", "department"
    ).unionByName(
        library_registry.select(
            F.lit("library").alias("source"), F.col("row_no").alias("record_id"), "department_id", "department"
        )
    )
    return facts.join(known, "department_id", "left_anti").select("source", "record_id", "department_id", "department")


def departments_without_population(departments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Conformed departments whose census population cannot carry a rate.

    Rates per 1,000 people skip departments with no usable total, so they vanish
    from those reports without a trace; a capital commune is not skipped but
    leaves a gap in the capital's merged row.  This lists both for review.  A
    department is listed once, under the first reason that applies:
    'missing_total' (no printed total, or one that is not a number),
    'zero_total' (a printed total of 0, as for rows added by the rules), or
    'no_school_age_rows' (no census row falls in any school-age band).
    Output: department_id, department, province_id, pop_total,
    school_age_population (the sum of the bands), reason.

    The dimension holds one row per department, so this is a narrow projection
    and filter over it: no shuffle beyond building the dimension.
    """
    from functools import reduce
    from operator import add

    from pyspark.sql import functions as F

    school_age = reduce(add, [F.coalesce(F.col(c), F.lit(0)) for c in rules.bands]).cast("bigint")
    total = F.col("pop_total")
    reason = (
        F.when(total.isNull(), "missing_total")
        .when(total == 0, "zero_total")
        .when(school_age == 0, "no_school_age_rows")
    )
    return departments.select(
        "department_id", "department", "province_id", "pop_total",
        school_age.alias("school_age_population"), reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def registry_freshness(school_registry: DataFrame, cutoff: str = "2020-01-01 00:00:00") -> DataFrame:
    """Per province, the oldest and newest change of a school record and the share of records older than ``cutoff``.

    Records without a time do not count; a province that has only such records
    gets NULLs.
    """
    from pyspark.sql import functions as F

    changed = F.col("updated_at")
    stale = F.count_if(changed < F.lit(cutoff).cast(dict(school_registry.dtypes)["updated_at"]))
    return school_registry.groupBy("province").agg(
        F.min(changed).alias("oldest"),
        F.max(changed).alias("newest"),
        F.try_divide(stale.cast("double"), F.count(changed).cast("double")).alias("stale_share"),
    )
