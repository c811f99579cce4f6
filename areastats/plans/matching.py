"""Links between registry rows found by comparing texts: shared addresses, and codes recovered from names."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.functions.text import match_key
from areastats.operators.components import connected_components
from areastats.plans.rules import DEFAULT_RULES, Rules


def _address_keys(registry: DataFrame, record_id: str, rules: Rules) -> DataFrame:
    """(record, area, address) of the rows that can share an address; the capital is one area."""
    code = F.col("department_id")
    area = F.when(code.between(*rules.capital_range), F.lit(rules.capital_code).cast("long")).otherwise(code)
    address = F.regexp_replace(match_key("address"), " +", " ")
    return registry.select(record_id, area.alias("area"), address.alias("address_key")).where("address_key != ''")


def libraries_in_schools(library_registry: DataFrame, school_registry: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct (row_no, school_id) of libraries and schools of one department with the same address.

    Case, accents and repeated spaces do not count.  Rows without a code or an
    address pair with nothing.  Area and address together are the join key, so
    a department with many rows is spread over tasks.
    """
    libraries = _address_keys(library_registry, "row_no", rules)
    schools = _address_keys(school_registry, "school_id", rules).distinct()
    return libraries.join(schools, ["area", "address_key"]).select("row_no", "school_id").distinct()


#: Edits up to which names are matched by looking up what is left after deletions.
INDEXED_EDITS = 2


def _deletions(name: str) -> Column:
    """All texts left after deleting up to ``INDEXED_EDITS`` characters."""
    left = F.array(F.col(name))
    for _ in range(INDEXED_EDITS):
        shorter = F.flatten(F.transform(left, lambda text: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
            lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))),
        )))
        left = F.array_union(left, shorter)
    return left


def nearest_names(names: DataFrame, known: DataFrame) -> DataFrame:
    """For each row of ``names`` (own_id, name, own_distance) the (known_id, known_name, distance) that differs in the fewest edits.

    A tie goes to the row's ``own_id``, then to the smallest.  Two names within
    two edits have a text in common that is left after at most two deletions in
    each, so most names meet few others.  Only a name with nothing so near is
    compared with those whose length allows a distance of ``own_distance``.
    """
    distance = F.levenshtein("name", "known_name").cast("long")
    longest = known.agg(F.max(F.length("known_name"))).first()[0] or 0
    # Longer names can't be within reach of the index.
    indexed = names.where(F.length("name") <= longest + INDEXED_EDITS).withColumn("left", F.explode(_deletions("name")))
    index = known.withColumn("left", F.explode(_deletions("known_name")))
    keys = ["own_id", "name", "own_distance"]
    best = F.min(F.struct("distance", (F.col("known_id") != F.col("own_id")).alias("other"), "known_id", "known_name")).alias("best")

    def pick(pairs: DataFrame) -> DataFrame:
        return pairs.withColumn("distance", distance).groupBy(*keys).agg(best)

    near = pick(indexed.join(index, "left").select(*keys, "known_id", "known_name").distinct()).where(
        F.col("best.distance") <= INDEXED_EDITS
    )
    length = F.length("name")
    reach = F.sequence(
        F.greatest(length - F.col("own_distance"), F.lit(0)), F.greatest(F.least(length + F.col("own_distance"), F.lit(longest)), F.lit(0)),
    )
    within = F.greatest(length - F.col("own_distance"), F.lit(0)) <= longest
    far = pick(
        names.join(near, keys, "left_anti").where(within).withColumn("n", F.explode(reach))
        .join(known.withColumn("n", F.length("known_name").cast("long")), "n")
    )
    return near.unionByName(far).select(*keys, "best.known_id", "best.known_name", "best.distance")


def department_name_suggestions(library_mismatches: DataFrame, school_mismatches: DataFrame, departments: DataFrame) -> DataFrame:
    """For each distinct name that disagrees with its code, the department with the nearest name.

    Names are compared without accents, case and outer spaces.  A
    ``nearest_distance`` below ``own_distance`` hints at another place's name;
    equal ones at a misspelling.
    """
    columns = ["department_id", "registry_department"]
    found = (
        library_mismatches.select(F.lit("library").alias("source"), *columns, "model_department")
        .unionByName(school_mismatches.select(F.lit("school").alias("source"), *columns, "model_department"))
        .groupBy("source", *columns).agg(F.count("*").alias("findings"), F.min("model_department").alias("model_department"))
        .withColumns({"name": match_key("registry_department"), "own_name": match_key("model_department")})
        .withColumn("own_distance", F.levenshtein("name", "own_name").cast("long"))
    )
    known = departments.where("department IS NOT NULL AND department_id IS NOT NULL").select(
        F.col("department_id").alias("known_id"), "department", match_key("department").alias("known_name")
    )
    asked = found.select(F.col("department_id").alias("own_id"), "name", "own_distance").distinct()
    nearest = nearest_names(asked, known.select("known_id", "known_name").distinct()).withColumnRenamed("own_id", "department_id")
    named = known.groupBy("known_id", "known_name").agg(F.min("department").alias("nearest_department"))
    return (
        found.join(nearest, ["department_id", "name", "own_distance"]).join(named, ["known_id", "known_name"])
        .select(
            "source", *columns, "findings", "own_distance", F.col("known_id").alias("nearest_department_id"),
            "nearest_department", F.col("distance").alias("nearest_distance"),
        )
    )


def libraries_sharing_contacts(library_registry: DataFrame) -> DataFrame:
    """Groups of registry rows linked by an e-mail address, phone number or web address in common.

    (row_no, group_row_no, group_size) for rows with a link, the group named by
    its smallest row.  Rows with a common contact all link to the first of
    them, so a contact that many rows share gives one link each.
    """
    typed = lambda kind, values: F.transform(values, lambda v: F.concat(F.lit(kind), v))
    emails = F.filter(F.split(F.lower("email"), r"[\s,;]+"), lambda piece: piece.contains("@"))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    web = F.trim(F.lower("web"))
    nothing = F.array().cast("array<string>")
    contacts = F.concat(
        F.coalesce(typed("e", emails), nothing),
        F.when(F.length(digits) >= 6, typed("p", F.array(digits))).otherwise(nothing),
        F.when(web != "", typed("w", F.array(web))).otherwise(nothing),
    )
    held = library_registry.select("row_no", F.explode(F.array_distinct(contacts)).alias("contact"))
    first = held.groupBy("contact").agg(F.min("row_no").alias("b"), F.max("row_no").alias("last")).where("b != last")
    groups = connected_components(held.join(first, "contact").select(F.col("row_no").alias("a"), "b"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("row_no"), F.col("component").alias("group_row_no"), "group_size"
    )


def codes_by_name(recovered: DataFrame) -> DataFrame:
    """The code that ``recover_department_codes`` found for each combination of names and registry code.

    The code found depends on nothing else, so this table grows with the number
    of spellings, not with the registries.
    """
    return recovered.where("status = 'matched'").select(
        *[F.col(c).alias(f"found_{c}") for c in ("province", "department", "registry_code")], F.col("department_id").alias("found_code")
    ).distinct()


def with_recovered_codes(registry: DataFrame, codes: DataFrame) -> DataFrame:
    """``registry`` with the department codes that ``codes_by_name`` has for its rows, and ``old_department_id``."""
    same = {"province": "province", "department": "department", "registry_code": "department_id"}
    condition = reduce(and_, [registry[own].eqNullSafe(codes[f"found_{c}"]) for c, own in same.items()])
    return registry.join(codes, condition, "left").select(
        *[F.coalesce("found_code", c).alias(c) if c == "department_id" else registry[c] for c in registry.columns],
        registry["department_id"].alias("old_department_id"),
    )


def _unplaced(registry: DataFrame, source: str, record_id: str, known: DataFrame) -> DataFrame:
    rows = registry.select(
        F.lit(source).alias("source"), F.col(record_id).alias("record_id"), "province", "department", "department_id"
    )
    return rows.join(known, "department_id", "left_anti").withColumnRenamed("department_id", "registry_code")


def _key_or_null(text: str) -> Column:
    return F.nullif(match_key(text), F.lit(""))


def recover_department_codes(library_registry: DataFrame, school_registry: DataFrame, departments: DataFrame) -> DataFrame:
    """The department that the names of each row with a missing or unknown code point to.

    A department fits when its name equals the row's and the library registry
    lists its province under the row's province name; case, accents and outer
    spaces do not count.  ``status`` is 'matched' for one fitting department,
    'ambiguous' for several and 'unmatched' for none.

    Fitting departments are counted once per pair of names; registry rows meet
    only these counts.
    """
    known = departments.where("department_id IS NOT NULL").select("department_id").distinct()
    rows = (
        _unplaced(school_registry, "school", "school_id", known)
        .unionByName(_unplaced(library_registry, "library", "row_no", known))
        .distinct()
        .withColumns({"province_key": _key_or_null("province"), "department_key": _key_or_null("department")})
    )
    provinces = (
        library_registry.select("province_id", "province").distinct()
        .select("province_id", _key_or_null("province").alias("province_key")).distinct()
    )
    fitting = (
        departments.select("department_id", "province_id", _key_or_null("department").alias("department_key"))
        .join(provinces, "province_id")
        .groupBy("province_key", "department_key")
        .agg(F.count_distinct("department_id").alias("found"), F.min("department_id").alias("code"))
    )
    candidates = F.coalesce("found", F.lit(0).cast("long"))
    return rows.join(fitting, ["province_key", "department_key"], "left").select(
        "source", "record_id", "province", "department", "registry_code",
        candidates.alias("candidates"),
        F.when(candidates == 0, "unmatched").when(candidates == 1, "matched").otherwise("ambiguous").alias("status"),
        F.when(candidates == 1, F.col("code")).alias("department_id"),
    )
