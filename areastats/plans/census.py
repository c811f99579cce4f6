"""Views of the census report: sections, footers and how communes were recoded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.functions.text import ascii_fold, integer_or_null
from areastats.operators.ids import assign_row_id
from areastats.operators.relational import attach_aligned
from areastats.operators.sections import MARKER_ROW
from areastats.plans import model as m
from areastats.plans.rules import DEFAULT_RULES, Rules
from areastats.session import stored_or_none


def census_sections(census_cells: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every census row at or below its file's first marker, with its section and offset."""
    return m.census_sections(census_cells, rules).select(
        "file", "row_no", "label", "value", "section_code", "section_name", "offset"
    )


def census_section_footers(census_cells: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per section: the printed total's row and value, and the number of detail rows before it."""
    summary = m.section_summary(m.census_sections(census_cells, rules), rules)
    return summary.select(
        "file",
        F.col("section_code").alias("department_id"),
        "footer_row_no",
        integer_or_null("footer_value").alias("printed_total"),
        F.col("detail_rows").cast("long").alias("detail_rows"),
    )


def census_total_mismatch(census_cells: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sections whose printed total is missing or differs from the sum of their age rows.

    ``counted_total`` sums the people of every detail row (all ages, not only
    the school bands); ``difference`` is printed minus counted.
    """
    summary = m.section_summary(m.census_sections(census_cells, rules), rules)
    printed = integer_or_null("footer_value")
    return summary.select(
        "file",
        F.col("section_code").alias("department_id"),
        F.col("section_name").alias("department"),
        printed.alias("printed_total"),
        "counted_total",
        (printed - F.col("counted_total")).alias("difference"),
    ).where(F.col("printed_total").isNull() | (F.col("difference") != 0))


def reconcile_commune_codes(population: DataFrame, schools: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Commune sections with the registry code they take, the candidate count and the outcome."""
    return (
        m.reconcile_communes(population, schools, rules)
        .where(F.col("status").isNotNull())
        .select(
            "file",
            F.col("source_code").alias("census_code"),
            "department",
            "candidates",
            "department_id",
            "status",
        )
    )


def _stored(df: DataFrame) -> DataFrame:
    stored = stored_or_none(df)
    return df if stored is None else stored


def attach_population_by_position(census_cells: DataFrame, schools: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Populations attached to departments by position, as a spreadsheet concatenation would.

    The department list is the union (duplicates removed) of the commune
    sections paired with every school-registry code carrying their exact name
    and the other sections with their own codes, in code order.  The
    populations are the sections in report order.  The n-th department gets
    the n-th population; ``names_agree`` shows where the two orders line up.
    Both sides are numbered with dense ids, so no step gathers a whole side.
    """
    # Both lists are read several times (numbering counts them first), so each is stored once
    # when the session has a checkpoint folder instead of re-running the census pipeline.
    population = _stored(m.build_population(census_cells, rules, keep_marker_row=True))
    prefix = rules.commune_prefix.rstrip()
    communes = (
        population.where(F.col("department").startswith(prefix))
        .join(
            # Distinct (name, code) pairs first: the join then meets one row per code, not per school.
            schools.select(F.col("department"), F.col("department_id").alias("school_code"))
            .where(F.col("school_code").isNotNull() & F.col("department").startswith(prefix))
            .distinct(),
            "department",
            "inner",
        )
        .select("department", F.col("school_code").alias("department_id"))
    )
    others = population.where(~F.coalesce(F.col("department").startswith(rules.commune_prefix), F.lit(False))).select(
        "department", "department_id"
    )
    listed = _stored(communes.unionByName(others).distinct())
    left = assign_row_id(listed, ["department_id", "department"], id_col="ordinal")
    sections = population.select(
        F.col("file").alias("section_file"),
        MARKER_ROW,
        F.col("department_id").alias("section_code"),
        F.col("department").alias("section_department"),
        "pop_kindergarten",
        "pop_primary",
        "pop_secondary",
        "pop_total",
    )
    right = assign_row_id(sections, ["section_file", MARKER_ROW], id_col="ordinal").drop(MARKER_ROW)
    joined = attach_aligned(left, right, "ordinal")
    agree = F.lower(ascii_fold("department")) == F.lower(ascii_fold("section_department"))
    return joined.select(
        "ordinal",
        "department_id",
        "department",
        "section_file",
        "section_code",
        "section_department",
        "pop_kindergarten",
        "pop_primary",
        "pop_secondary",
        "pop_total",
        F.coalesce(agree, F.lit(False)).alias("names_agree"),
    )
