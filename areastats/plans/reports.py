"""Reports over the model tables.

Every fact table is aggregated to one row per department before it meets the
department and province dimensions, so the joins only ever see small inputs
and no fact rows fan out against each other.  Counting is done with partial
(map-side) aggregation, which keeps a department holding a large share of the
registry from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areastats.functions.codes import parent_code, rate_per
from areastats.functions.text import email_provider, relabel, year_prefix
from areastats.operators.aggregates import box_stats, distinct_counts, most_frequent, top_values
from areastats.plans.model import Model
from areastats.plans.rules import DEFAULT_RULES, Rules


def _with_province(departments: DataFrame, provinces: DataFrame) -> DataFrame:
    """Departments whose province is known, with the province name."""
    return departments.join(provinces.select("province_id", "province"), "province_id", "inner")


def _count_by(df: DataFrame, key: Column, alias: str) -> DataFrame:
    return df.select(key.alias("department_id")).groupBy("department_id").agg(F.count(F.lit(1)).alias(alias))


def _distinct_schools_by(schools: DataFrame, key: Column, alias: str) -> DataFrame:
    return (
        schools.where(F.col("school_id").isNotNull())
        .select(key.alias("department_id"), "school_id")
        .distinct()
        .groupBy("department_id")
        .agg(F.count(F.lit(1)).alias(alias))
    )


def _zero(col: str) -> Column:
    return F.expr(f"CAST(coalesce(`{col}`, 0) AS BIGINT) AS `{col}`")


# ---------------------------------------------------------------- schools by level


def schools_by_level(model: Model, rules: Rules = DEFAULT_RULES, ordered: bool = True) -> DataFrame:
    """Per department (the capital as its communes), schools at each level beside that level's population.

    Rows are sorted by province, then most primaries first; ``ordered=False``
    skips that global sort for callers that reorder the rows themselves.
    """
    # One row per school, so only the registry's grouping by school moves many rows.
    by_level = (
        model.school_places.select(F.explode("department_ids").alias("department_id"), "level_0", "level_1", "level_2")
        .groupBy("department_id")
        .agg(
            F.count_if("level_0").alias("kindergartens"),
            F.count_if("level_1").alias("primaries"),
            F.count_if("level_2").alias("secondaries"),
        )
    )
    departments = _with_province(
        model.departments.where(~F.coalesce(F.col("department_id") == rules.capital_code, F.lit(False))),
        model.provinces,
    )
    rows = departments.join(by_level, "department_id", "left").select(
        "province",
        "department_id",
        "department",
        _zero("kindergartens"),
        "pop_kindergarten",
        _zero("primaries"),
        "pop_primary",
        _zero("secondaries"),
        "pop_secondary",
    )
    if not ordered:
        return rows
    return rows.orderBy(
        F.col("province").asc_nulls_last(),
        F.col("primaries").desc(),
        F.col("department").asc_nulls_last(),
        "department_id",
    )


def supply_vs_population(by_level: DataFrame) -> DataFrame:
    """Schools-by-level rows as (population, schools) points, one series per level."""
    points = F.explode(
        F.array(
            F.struct(F.lit("kindergarten").alias("level"), F.col("pop_kindergarten").alias("population"),
                     F.col("kindergartens").alias("schools")),
            F.struct(F.lit("primary").alias("level"), F.col("pop_primary").alias("population"),
                     F.col("primaries").alias("schools")),
            F.struct(F.lit("secondary").alias("level"), F.col("pop_secondary").alias("population"),
                     F.col("secondaries").alias("schools")),
        )
    ).alias("__p")
    return (
        by_level.select("province", "department_id", "department", points)
        .select(
            F.col("__p.level").alias("level"),
            "province",
            "department_id",
            "department",
            F.col("__p.population").cast("long").alias("population"),
            F.col("__p.schools").cast("long").alias("schools"),
        )
        .orderBy("level", F.col("population").asc_nulls_last(), "department_id")
    )


def school_supply_gaps(points: DataFrame) -> DataFrame:
    """Per point of ``supply_vs_population``, the schools its population would have at its level's average rate.

    ``gap`` is the schools above (or, negative, below) that number; both are
    NULL in a level without population.
    """
    rates = points.groupBy("level").agg(
        F.try_divide(F.sum("schools").cast("double"), F.sum("population").cast("double")).alias("rate")
    )
    # At most one row per level.
    expected = F.col("rate") * F.coalesce("population", F.lit(0))
    return points.join(F.broadcast(rates), "level").select(
        "level", "province", "department_id", "department", "population", "schools",
        expected.alias("expected_schools"), (F.col("schools") - expected).alias("gap"),
    )


def future_school_demand(points: DataFrame, future_departments: DataFrame) -> DataFrame:
    """Primary and secondary points of ``supply_vs_population`` with the population to come and the schools it needs.

    ``future_departments`` are the departments with the bands counting those who
    will be of a level's age (``Rules.in_years``).  ``schools_needed`` keeps
    today's ratio of schools to population, and is NULL without population.
    """
    coming = future_departments.select("department_id", F.explode(F.create_map(
        F.lit("primary"), F.col("pop_primary"), F.lit("secondary"), F.col("pop_secondary"),
    )).alias("level", "future_population"))
    needed = F.try_divide(F.col("schools").cast("double") * F.col("future_population"), F.col("population").cast("double"))
    return points.join(coming, ["level", "department_id"]).select(
        "level", "province", "department_id", "department", "population", "schools", "future_population",
        needed.alias("schools_needed"),
    )


def library_supply_model(coverage_rows: DataFrame) -> DataFrame:
    """Least squares fit of a department's libraries by its schools and its population in thousands.

    Three rows (term, coefficient, std_error, n, r_squared).  NULL where the fit
    is undefined: under four departments, or schools and population that depend
    on each other.  Only means and covariances are gathered.
    """
    used = coverage_rows.where("population != 0").select(
        F.col("schools").cast("double").alias("s"), (F.col("population") / 1000).cast("double").alias("p"),
        F.col("libraries").cast("double").alias("y"),
    )
    pairs = ("ss", "pp", "sp", "sy", "py", "yy")
    moments = used.agg(
        F.count("*").alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in "spy"], *[F.covar_pop(*pair).alias(pair) for pair in pairs]
    )
    return (
        moments.selectExpr("*", "CASE WHEN n >= 4 AND ss * pp - sp * sp > 1e-12 * ss * pp THEN ss * pp - sp * sp END AS det")
        .selectExpr("*", "(sy * pp - py * sp) / det AS a", "(py * ss - sy * sp) / det AS b")
        .selectExpr("*", "greatest(yy - a * sy - b * py, 0D) AS rest")
        .selectExpr("*", "try_divide(rest, n - 3) AS variance")
        .selectExpr("n", "CASE WHEN det IS NOT NULL THEN 1 - try_divide(rest, yy) END AS r_squared", """inline(array(
            named_struct('term', 'intercept', 'coefficient', mean_y - a * mean_s - b * mean_p, 'std_error', sqrt(variance * (
                1 + (mean_s * mean_s * pp - 2 * mean_s * mean_p * sp + mean_p * mean_p * ss) / det))),
            named_struct('term', 'schools', 'coefficient', a, 'std_error', sqrt(variance * pp / det)),
            named_struct('term', 'population', 'coefficient', b, 'std_error', sqrt(variance * ss / det))))""")
        .select("term", "coefficient", "std_error", "n", "r_squared")
    )


# ---------------------------------------------------------------- libraries


def libraries_since(model: Model, rules: Rules = DEFAULT_RULES, year: int | None = None) -> DataFrame:
    """Per department not named like a commune, libraries founded in or after ``year``."""
    year = rules.founded_since if year is None else year
    counts = _count_by(model.library_facts.where(F.col("founded_year") >= year), F.col("department_id"), "libraries")
    named_commune = F.coalesce(F.col("department").startswith(rules.commune_report_prefix), F.lit(False))
    departments = _with_province(model.departments.where(~named_commune), model.provinces)
    return (
        departments.join(counts, "department_id", "left")
        .select("province", "department_id", "department", _zero("libraries"))
        .orderBy(F.col("province").asc_nulls_last(), F.col("libraries").desc(),
                 F.col("department").asc_nulls_last(), "department_id")
    )


def top_email_provider(model: Model) -> DataFrame:
    """Per department, the e-mail provider held by the most library rows (ties: smallest)."""
    top = most_frequent(model.library_facts.where(F.col("department_id").isNotNull()), "department_id", "email_provider")
    return (
        _with_province(model.departments, model.provinces)
        .join(top, "department_id", "inner")
        .select("province", "department_id", "department", "email_provider")
        .orderBy(F.col("province").asc_nulls_last(), F.col("department").asc_nulls_last(), "department_id")
    )


def email_provider_ranking(model: Model, k: int = 3) -> DataFrame:
    """Per department with any, its ``k`` most used e-mail providers and their share of its libraries with a provider."""
    top = top_values(model.library_facts.where("department_id IS NOT NULL"), "department_id", "email_provider", k)
    return _with_province(model.departments, model.provinces).join(top, "department_id").select(
        "province", "department_id", "department", "rank", "email_provider", F.col("n").alias("libraries"), "share"
    )


def newest_libraries(model: Model, library_registry: DataFrame, k: int = 3) -> DataFrame:
    """Per department, the ``k`` libraries with the latest founding year; a tie goes to the earlier registry row.

    Departments look their libraries up in a correlated subquery, which Spark
    turns into a ranking with a limit per department before the shuffle.
    """
    founded = library_registry.select(
        F.col("department_id").alias("code"), "row_no", "name", year_prefix("founded").alias("founded_year")
    ).where("founded_year IS NOT NULL")
    latest = (
        founded.where(F.col("code") == F.col("area_id").outer())
        .orderBy(F.col("founded_year").desc(), "row_no").limit(k)
    )
    order = Window.partitionBy("area_id").orderBy(F.col("founded_year").desc(), "row_no")
    # The subquery must not have a column of the same name, or the condition means that one.
    areas = _with_province(model.departments, model.provinces).withColumnRenamed("department_id", "area_id")
    return areas.lateralJoin(latest).select(
        "province", F.col("area_id").alias("department_id"), "department", F.row_number().over(order).cast("long").alias("rank"),
        "row_no", "name", "founded_year",
    )


def library_spread(model: Model, library_registry: DataFrame) -> DataFrame:
    """Per department with libraries, their number and how many localities, addresses and e-mail providers they have."""
    placed = library_registry.where("department_id IS NOT NULL").select(
        "department_id", "locality", "address", email_provider("email").alias("provider")
    )
    counted = distinct_counts(
        placed, "department_id", {"localities": "locality", "addresses": "address", "email_providers": "provider"}, "libraries"
    )
    return _with_province(model.departments, model.provinces).join(counted, "department_id").select(
        "province", "department_id", "department", "libraries", "localities", "addresses", "email_providers"
    )


def libraries_by_province(model: Model) -> DataFrame:
    """Library rows per province, reached through the library's department."""
    counts = _count_by(model.library_facts.where(F.col("department_id").isNotNull()), F.col("department_id"), "n")
    return (
        _with_province(model.departments, model.provinces)
        .join(counts, "department_id", "inner")
        .groupBy("province_id", "province")
        .agg(F.sum("n").cast("long").alias("libraries"))
        .orderBy("libraries", F.col("province").asc_nulls_last(), "province_id")
    )


# ---------------------------------------------------------------- coverage


def coverage(
    model: Model, rules: Rules = DEFAULT_RULES, capital_population: str = "communes", ordered: bool = True
) -> DataFrame:
    """Per department, distinct schools, libraries and population, the capital merged into one row.

    The capital row counts schools and libraries over every capital code.
    Its population is the communes' sum (``capital_population='communes'``),
    or, with ``'all'``, the sum over every capital code including the
    capital's own total row, which counts its people twice.  ``ordered=False``
    skips the final sort for callers that reorder the rows themselves.
    """
    lo, hi = rules.capital_range
    code = F.col("department_id")
    area = F.when(code.between(lo, hi), F.lit(rules.capital_code).cast("long")).otherwise(code)
    schools = _distinct_schools_by(model.schools, area, "schools")
    libraries = _count_by(model.library_facts, area, "libraries")

    # One pass over the departments: each row outside the capital stands for itself, each
    # capital row counted for population contributes to the single capital row.
    first = lo + 1 if capital_population == "communes" else lo
    capital = f"CAST({int(rules.capital_code)} AS BIGINT)"
    name = rules.capital_department.replace("'", "''")
    spark = model.departments.sparkSession
    always_total = spark.range(1).selectExpr(
        "true AS is_total", f"{capital} AS department_id", f"'{name}' AS department",
        "CAST(NULL AS BIGINT) AS province_id", "CAST(NULL AS BIGINT) AS pop_total",
    )
    rows = (
        model.departments.selectExpr(
            "explode(array_compact(array("
            f"CASE WHEN NOT coalesce(department_id BETWEEN {int(lo)} AND {int(hi)}, false) THEN named_struct("
            "'is_total', false, 'department_id', department_id, 'department', department, "
            "'province_id', province_id, 'pop_total', pop_total) END, "
            f"CASE WHEN department_id BETWEEN {int(first)} AND {int(hi)} THEN named_struct("
            f"'is_total', true, 'department_id', {capital}, 'department', '{name}', "
            "'province_id', CAST(NULL AS BIGINT), 'pop_total', pop_total) END"
            "))) AS e"
        )
        .select("e.*")
        .unionByName(always_total)
        .groupBy("is_total", "department_id", "department", "province_id")
        .agg(F.expr("CAST(sum(pop_total) AS BIGINT) AS population"))
    )
    placed = rows.join(model.provinces.select("province_id", "province", F.lit(True).alias("known")), "province_id", "left").where(
        F.col("is_total") | F.col("known")
    )
    province = F.when(F.col("is_total"), F.lit(rules.capital_province)).otherwise(F.col("province"))
    covered = (
        placed.select(province.alias("province"), "department_id", "department", "population")
        .join(schools, "department_id", "left")
        .join(libraries, "department_id", "left")
        .select("province", "department_id", "department", _zero("schools"), _zero("libraries"), "population")
    )
    if not ordered:
        return covered
    return covered.orderBy(F.col("schools").desc(), F.col("libraries").desc(), F.col("province").asc_nulls_last(),
                           F.col("department").asc_nulls_last(), "department_id")


def area_totals(model: Model, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Schools, libraries and population of each department of ``coverage``, each province and the country.

    A school listed in several departments counts once in every area that holds
    any of them, so its areas can't be added up: they are counted together, in
    one pass over grouping sets.
    """
    departments = coverage(model, rules, ordered=False).withColumn("province_id", parent_code("department_id"))
    lo, hi = rules.capital_range
    code = F.col("department_id")
    area = F.when(code.between(lo, hi), F.lit(rules.capital_code).cast("long")).otherwise(code)
    names = ["province_id", "province", "department_id", "department"]
    schools = (
        model.schools.where("school_id IS NOT NULL").select("school_id", area.alias("department_id")).distinct()
        .join(departments.select(*names), "department_id")
    )
    nothing = F.lit(None).cast("long")
    facts = schools.select(*names, "school_id", nothing.alias("libraries"), nothing.alias("population")).unionByName(
        departments.select(*names, nothing.alias("school_id"), "libraries", "population")
    )
    kinds = F.when(F.grouping("province_id") == 1, "country").when(F.grouping("department_id") == 1, "province")
    return (
        facts.groupingSets([names, names[:2], []], *names)
        .agg(
            kinds.otherwise("department").alias("level"), F.count_distinct("school_id").alias("schools"),
            F.sum("libraries").alias("libraries"), F.sum("population").alias("population"),
        )
        .where(F.col("libraries").isNotNull())  # the country's row comes even without departments
        .select("level", *names, "schools", "libraries", "population")
    )


def rates_per_thousand(coverage_rows: DataFrame, per: int = 1000) -> DataFrame:
    """Schools and libraries per ``per`` people, for rows with a known, non-zero population."""
    return (
        coverage_rows.where(F.col("population").isNotNull() & (F.col("population") != 0))
        .select(
            "province",
            "department_id",
            "department",
            rate_per("schools", "population", per).alias("schools_per_1000"),
            rate_per("libraries", "population", per).alias("libraries_per_1000"),
        )
    )


def rate_correlation(rates: DataFrame) -> DataFrame:
    """Pearson correlation of schools and libraries per 1,000 people across departments.

    The study's question is whether areas well served by schools are also well
    served by libraries; this measures it per province and over the whole
    country (scope 'all', province NULL).  ``departments`` counts the rate rows
    that carry both rates.  The correlation is NULL where it is undefined:
    fewer than two departments, or a rate that is the same in all of them.
    Output: scope, province, departments, correlation.

    The input holds one row per department and ``corr`` aggregates partially
    before the shuffle, so this adds one small exchange to the rates plan.
    """
    both = F.col("schools_per_1000").isNotNull() & F.col("libraries_per_1000").isNotNull()
    x = F.when(both, F.col("schools_per_1000"))
    y = F.when(both, F.col("libraries_per_1000"))
    # corr() divides by zero on a constant rate, which ANSI mode turns into an error;
    # covariance over the root of the variances is the same ratio, NULL where undefined.
    r = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    return (
        rates.rollup("province")
        .agg(
            F.grouping("province").alias("is_all"),
            F.count(F.when(both, 1)).alias("departments"),
            r.alias("correlation"),
        )
        .select(
            F.when(F.col("is_all") == 1, "all").otherwise("province").alias("scope"),
            "province",
            "departments",
            "correlation",
        )
        .orderBy(F.col("scope").desc(), F.col("province").asc_nulls_last())
    )


# ---------------------------------------------------------------- distribution


def school_distribution(model: Model, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per province, box statistics of the number of schools per department.

    Departments without schools are not observations.  The observations are
    one row per department, so each province's group is bounded by its
    number of departments.
    """
    per_department = _distinct_schools_by(model.schools, F.col("department_id"), "schools")
    observations = _with_province(model.departments, model.provinces).join(per_department, "department_id", "inner")
    stats = box_stats(observations, ["province_id", "province"], "schools")
    return stats.select(
        "province_id",
        "province",
        relabel("province", rules.short_labels).alias("label"),
        F.col("n").cast("long").alias("n"),
        "mean",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        F.col("outliers").cast("array<bigint>").alias("outliers"),
    ).orderBy(F.col("median").desc(), F.col("province").asc_nulls_last(), "province_id")
