"""Cleaning pipeline: registries and census to the six model tables.

Model tables (key first):

- provinces      province_id, province
- departments    department_id, department, province_id, pop_kindergarten,
                 pop_primary, pop_secondary, pop_total
- libraries      library_id, department_id, department, email_provider, founded_year
- schools        school_id, department_id, department
- levels         level_id, level
- school_levels  school_id, level_id
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from areastats.functions.codes import parent_code, trailing_code
from areastats.functions.text import ascii_fold, email_provider, integer_or_null, year_prefix
from areastats.operators.aggregates import first_per_key
from areastats.operators.ids import assign_row_id
from areastats.operators.relational import any_flag_set, broadcast_if_bounded, flags_to_bridge, override_rows, reconcile_codes
from areastats.operators.sections import MARKER_ROW, assign_sections, section_part
from areastats.plans.rules import DEFAULT_RULES, Rules
from areastats.session import stored_or_none
from areastats.sources.tables import Inputs

POPULATION_COLUMNS = ["pop_kindergarten", "pop_primary", "pop_secondary", "pop_total"]


class Model:
    """The six model tables, each built on first use.

    Tables may be given ready (for example read back from storage) or as
    zero-argument builders; ``libraries`` needs a small counting job for its
    dense ids, so it is only built when a report asks for it.
    """

    EXTRAS = ("library_facts", "school_places")
    NAMES = ("provinces", "departments", "libraries", "schools", "levels", "school_levels")

    def __init__(self, **tables):
        unknown = set(tables) - set(self.NAMES) - set(self.EXTRAS)
        if unknown:
            raise TypeError(f"unknown model tables: {sorted(unknown)}")
        self._sources = tables
        self._built: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._built:
            source = self._sources[name]
            self._built[name] = source() if callable(source) else source
        return self._built[name]

    provinces = property(lambda self: self._get("provinces"))
    departments = property(lambda self: self._get("departments"))
    libraries = property(lambda self: self._get("libraries"))
    schools = property(lambda self: self._get("schools"))
    levels = property(lambda self: self._get("levels"))
    school_levels = property(lambda self: self._get("school_levels"))

    @property
    def library_facts(self) -> DataFrame:
        """Library rows for counting: the libraries table, or the same rows without ids when given."""
        return self._get("library_facts") if "library_facts" in self._sources else self.libraries

    @property
    def school_places(self) -> DataFrame:
        """Each kept school's levels and department codes, one row per school."""
        return self._get("school_places")

    def tables(self) -> dict[str, DataFrame]:
        return {name: self._get(name) for name in self.NAMES}


# ---------------------------------------------------------------- libraries


def build_libraries(library_registry: DataFrame) -> DataFrame:
    """One row per registry row: a dense id in ``row_no`` order, provider and founding year."""
    rows = library_registry.select("row_no", "department_id", "department", "email", "founded")
    ranked = assign_row_id(rows, "row_no", id_col="library_id")
    return ranked.select(
        "library_id",
        "department_id",
        "department",
        email_provider("email").alias("email_provider"),
        year_prefix("founded").alias("founded_year"),
    )


def library_facts(library_registry: DataFrame) -> DataFrame:
    """The library columns reports count by, one row per registry row, without the dense id."""
    return library_registry.select(
        "department_id",
        "department",
        email_provider("email").alias("email_provider"),
        year_prefix("founded").alias("founded_year"),
    )


def build_provinces(library_registry: DataFrame) -> DataFrame:
    """First province name seen (smallest ``row_no``) for each non-NULL province code."""
    return first_per_key(library_registry, "province_id", "row_no", ["province"])


# ---------------------------------------------------------------- schools


def kept_school_rows(school_registry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Registry rows of regular schools that offer at least one level."""
    levels = " OR ".join(f"`{flag}` = 1" for flag in rules.any_level_flags)
    return school_registry.where(F.expr(f"`{rules.regular_flag}` = 1 AND ({levels})"))


def build_schools(school_registry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct (school_id, department_id, department) of kept rows, values unchanged."""
    return kept_school_rows(school_registry, rules).select("school_id", "department_id", "department").distinct()


def build_school_levels(school_registry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct (school_id, level_id) for every level a kept school offers."""
    return flags_to_bridge(kept_school_rows(school_registry, rules), "school_id", rules.level_flags)


def school_places(school_registry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per kept school: its distinct department codes, and a flag ``level_<id>`` per level it offers anywhere."""
    return (
        kept_school_rows(school_registry, rules)
        .where(F.col("school_id").isNotNull())
        .groupBy("school_id")
        .agg(
            F.collect_set("department_id").alias("department_ids"),
            *[
                F.max(F.coalesce(any_flag_set(flags), F.lit(False))).alias(f"level_{level}")
                for level, flags in rules.level_flags.items()
            ],
        )
    )


def places_from_tables(schools: DataFrame, school_levels: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The rows of ``school_places``, put together from the two stored tables."""
    departments = schools.where("school_id IS NOT NULL").groupBy("school_id").agg(
        F.collect_set("department_id").alias("department_ids")
    )
    levels = school_levels.groupBy("school_id").agg(
        *[F.max(F.col("level_id") == level).alias(f"level_{level}") for level in rules.level_flags]
    )
    return departments.join(levels, "school_id")


def build_levels(spark: SparkSession, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The level lookup table."""
    schema = T.StructType([T.StructField("level_id", T.LongType()), T.StructField("level", T.StringType())])
    return spark.createDataFrame([(int(k), v) for k, v in sorted(rules.levels.items())], schema)


# ---------------------------------------------------------------- census


def is_marker(rules: Rules = DEFAULT_RULES, label: str = "label"):
    """A census section marker: the label starts with the marker text and ends in the code digits."""
    return F.expr(
        f"coalesce(startswith(`{label}`, '{rules.marker_prefix}') AND `{label}` RLIKE '[0-9]{{{rules.code_width}}}\\\\z', false)"
    )


# For SQL text, where a backslash is written twice.
INTEGER_SQL = r"^[+-]?[0-9]+\\z"


FOOTER_TRACK = "previous_footer_like"


def census_sections(census_cells: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every row at or below its file's first marker, tagged with its section, offset and part.

    ``part`` is 'head' (marker, blank and caption rows), 'detail' (an age
    row), 'footer' (the printed total) or 'after' (rows below the footer).
    """
    footer_like = f"NOT coalesce(label RLIKE '{INTEGER_SQL}', false)"
    sections = assign_sections(
        census_cells,
        is_marker(rules),
        {
            "section_code": trailing_code("label", rules.code_width),
            "section_name": F.col("value"),
        },
        partition_by=["file"],
        order_by="row_no",
        offset_col="offset",
        bucket_width=rules.section_bucket_rows,
        track={FOOTER_TRACK: F.expr(footer_like)},
    )
    part = section_part("offset", footer_like, FOOTER_TRACK, rules.first_detail_offset)
    return sections.select(*[c for c in sections.columns if c != FOOTER_TRACK], part.alias("part"))


def section_summary(sections: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per section: code, name, band sums, footer row and value, detail row count.

    A single aggregation over the tagged rows; the footer is the one row
    whose part is 'footer'.
    """
    people = f"coalesce(CASE WHEN value RLIKE '{INTEGER_SQL}' THEN try_cast(value AS BIGINT) END, 0)"
    bands = [
        f"CAST(coalesce(sum(CASE WHEN part = 'detail' AND try_cast(label AS BIGINT) BETWEEN {int(lo)} AND {int(hi)} "
        f"THEN {people} END), 0) AS BIGINT) AS `{band}`"
        for band, (lo, hi) in rules.bands.items()
    ]
    return sections.groupBy("file", MARKER_ROW, "section_code", "section_name").agg(
        *[F.expr(b) for b in bands],
        F.expr("max(CASE WHEN part = 'footer' THEN named_struct('r', row_no, 'v', value) END) AS __footer"),
        F.expr("count_if(part = 'detail') AS detail_rows"),
        F.expr(f"CAST(coalesce(sum(CASE WHEN part = 'detail' THEN {people} END), 0) AS BIGINT) AS counted_total"),
    ).selectExpr(
        "file",
        MARKER_ROW,
        "section_code",
        "section_name",
        *[f"`{b}`" for b in rules.bands],
        "__footer.r AS footer_row_no",
        "__footer.v AS footer_value",
        "detail_rows",
        "counted_total",
    )


def build_population(census_cells: DataFrame, rules: Rules = DEFAULT_RULES, keep_marker_row: bool = False) -> DataFrame:
    """One row per census section: code, name, age-band sums and the printed total.

    With ``keep_marker_row`` the marker's ``row_no`` is kept as ``marker_row_no``.
    """
    summary = section_summary(census_sections(census_cells, rules), rules)
    return summary.select(
        "file",
        *([MARKER_ROW] if keep_marker_row else []),
        F.col("section_code").alias("department_id"),
        F.col("section_name").alias("department"),
        *rules.bands,
        integer_or_null("footer_value").alias("pop_total"),
    )


def reconcile_communes(population: DataFrame, schools: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Census sections with the capital's communes recoded to the school registry's codes.

    A section whose name starts with the commune prefix takes the smallest
    school-registry code carried by schools with exactly that department name;
    with none it keeps its census code.  Adds ``source_code``,
    ``candidates`` and ``status``.
    """
    communes = schools.where(F.col("department").startswith(rules.commune_prefix))
    return reconcile_codes(
        population,
        communes,
        name="department",
        code="department_id",
        where=F.col("department").startswith(rules.commune_prefix),
    )


def build_departments(
    population: DataFrame,
    schools: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Conform the department dimension in five ordered steps.

    1. Communes take their code from the schools, by exact name.
    2. Names are folded to ASCII; the province code is the code without its
       last three digits.
    3. The capital row is added with the sums over all capital codes.
    4. The extra departments are added with zero population, names unfolded.
    5. Code corrections are applied by province and folded name.
    """
    spark = population.sparkSession
    recoded = reconcile_communes(population, schools, rules)
    lo, hi = rules.capital_range
    # Each section is kept as itself and, when it lies in the capital, also contributes to the
    # capital row; one aggregation then yields both, so the census is processed once.
    section_key = [c for c in ("file", MARKER_ROW, "source_code") if c in recoded.columns]
    types = dict(recoded.dtypes)
    measures = ", ".join(f"'{c}', {c}" for c in POPULATION_COLUMNS)
    own_keys = ", ".join(f"'{c}', `{c}`" for c in section_key)
    total_keys = ", ".join(f"'{c}', CAST(NULL AS {types[c]})" for c in section_key)
    capital = f"'{rules.capital_department}'"
    entries = recoded.selectExpr(
        "explode(array_compact(array("
        f"named_struct('is_total', false, {own_keys}, 'department_id', department_id, "
        f"'department', department, {measures}), "
        f"CASE WHEN department_id BETWEEN {int(lo)} AND {int(hi)} THEN named_struct('is_total', true, {total_keys}, "
        f"'department_id', CAST({int(rules.capital_code)} AS BIGINT), 'department', {capital}, {measures}) END"
        "))) AS e"
    ).select("e.*")
    always_total = spark.range(1).selectExpr(
        "true AS is_total",
        *[f"CAST(NULL AS {types[c]}) AS `{c}`" for c in section_key],
        f"CAST({int(rules.capital_code)} AS BIGINT) AS department_id",
        f"{capital} AS department",
        *[f"CAST(NULL AS BIGINT) AS {c}" for c in POPULATION_COLUMNS],
    )
    summed = entries.unionByName(always_total).groupBy("is_total", *section_key, "department_id", "department").agg(
        *[F.expr(f"CAST(sum({c}) AS BIGINT) AS {c}") for c in POPULATION_COLUMNS]
    )
    folded = summed.select(
        "department_id",
        F.when(F.col("is_total"), F.col("department")).otherwise(ascii_fold("department")).alias("department"),
        F.when(F.col("is_total"), F.lit(rules.capital_province_id).cast("long"))
        .otherwise(parent_code("department_id")).alias("province_id"),
        *POPULATION_COLUMNS,
    )
    schema = T.StructType(
        [
            T.StructField("department_id", T.LongType()),
            T.StructField("department", T.StringType()),
            T.StructField("province_id", T.LongType()),
            *[T.StructField(c, T.LongType()) for c in POPULATION_COLUMNS],
        ]
    )
    extra = spark.createDataFrame(
        [(code_, name, prov, 0, 0, 0, 0) for code_, name, prov in rules.extra_departments], schema
    )
    departments = folded.unionByName(extra)
    patch_schema = T.StructType(
        [
            T.StructField("province_id", T.LongType()),
            T.StructField("department", T.StringType()),
            T.StructField("new_department_id", T.LongType()),
        ]
    )
    patches = spark.createDataFrame(list(rules.code_patches), patch_schema)
    return override_rows(departments, patches, ["province_id", "department"]).select(
        "department_id", "department", "province_id", *POPULATION_COLUMNS
    )


# ---------------------------------------------------------------- whole model


def department_dimension(departments: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The department dimension as joins should see it: stored once, broadcast when small.

    Its rows come from the census sections, so registry growth does not grow
    it; the bounded count still checks the size before it is broadcast to the
    row-level joins of the audits.  Without a checkpoint folder the plan is
    returned as is and Spark picks the joins.
    """
    stored = stored_or_none(departments)
    if stored is None:
        return departments
    return broadcast_if_bounded(stored, rules.dimension_broadcast_rows)



def build_model(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES, store_dimension: bool = True,
    counted: Inputs | None = None,
) -> Model:
    """All six model tables over the same inputs, each built when first used.

    With ``store_dimension`` the departments are stored and size-checked
    (``department_dimension``); a job that writes the model itself passes
    False and checks the written table instead.  Schools and libraries are those
    of ``counted`` if given; areas always come from ``inputs``.
    """
    counted = counted or inputs
    schools = build_schools(inputs.school_registry, rules)

    def departments() -> DataFrame:
        built = build_departments(build_population(inputs.census_cells, rules, keep_marker_row=True), schools, rules)
        return department_dimension(built, rules) if store_dimension else built

    return Model(
        provinces=lambda: build_provinces(inputs.library_registry),
        departments=departments,
        libraries=lambda: build_libraries(counted.library_registry),
        library_facts=lambda: library_facts(counted.library_registry),
        schools=lambda: build_schools(counted.school_registry, rules),
        levels=lambda: build_levels(spark, rules),
        school_levels=lambda: build_school_levels(counted.school_registry, rules),
        school_places=lambda: school_places(counted.school_registry, rules),
    )
