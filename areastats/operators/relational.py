"""Flag columns to rows, corrections, code reconciliation and size-checked joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_flag_set(flags: Sequence[str]) -> Column:
    """At least one flag equals 1, for use in filters and ``when``.

    Written as a plain disjunction of equalities (NULL where no flag is 1 and
    some are NULL, which a filter treats as false) so that the Parquet scan
    can evaluate it.
    """
    cond = None
    for flag in flags:
        term = F.col(flag) == 1
        cond = term if cond is None else cond | term
    return cond if cond is not None else F.lit(False)


def flags_to_bridge(
    df: DataFrame,
    key: str,
    groups: Mapping[int, Sequence[str]],
    key_alias: str | None = None,
    category_alias: str = "level_id",
) -> DataFrame:
    """One distinct (key, category) row per category with a flag equal to 1.

    ``groups`` maps a category id to its flag columns; any flag of the group
    counts.  One scan: the categories of a row are exploded from an array.
    """
    categories = F.array_compact(
        F.array(*[F.when(any_flag_set(flags), F.lit(cat).cast("long")) for cat, flags in groups.items()])
    )
    return (
        df.select(F.col(key).alias(key_alias or key), F.explode(categories).alias(category_alias))
        .distinct()
    )


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap however
    large ``df`` is; pass a stored table (written or checkpointed) so that the
    count does not recompute its plan.  Beyond the bound the join strategy is
    left to Spark, which with adaptive execution measures both sides at run
    time and splits skewed partitions.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def override_rows(
    df: DataFrame,
    patches: DataFrame,
    match_on: Sequence[str],
) -> DataFrame:
    """Replace column values in rows that match a correction list.

    ``patches`` holds the ``match_on`` columns plus ``new_<column>`` for every
    column to replace.  It is a fixed, short list, so it is broadcast.
    """
    match_on = list(match_on)
    replaced = [c[len("new_"):] for c in patches.columns if c.startswith("new_")]
    flagged = patches.withColumn("__patched", F.lit(True))
    joined = df.join(F.broadcast(flagged), match_on, "left")
    return joined.select(
        *[
            F.when(F.col("__patched"), F.col("new_" + c)).otherwise(F.col(c)).alias(c) if c in replaced else F.col(c)
            for c in df.columns
        ]
    )


def reconcile_codes(
    df: DataFrame,
    authority: DataFrame,
    name: str,
    code: str,
    where: Column,
    authority_name: str | None = None,
    authority_code: str | None = None,
) -> DataFrame:
    """Rows matching ``where`` take the smallest code the authority gives their exact name.

    Other rows, and rows whose name the authority does not know, keep their
    own code.  Adds ``candidates`` (distinct non-NULL authority codes for the
    name; NULL for rows outside ``where``), ``source_code`` (the original) and
    ``status``: 'matched', 'ambiguous', 'unmatched' or NULL outside ``where``.
    The authority is reduced to one row per name before the join.
    """
    a_name = authority_name or name
    a_code = authority_code or code
    lookup = (
        authority.where(F.col(a_code).isNotNull() & F.col(a_name).isNotNull())
        .groupBy(F.col(a_name).alias("__name"))
        .agg(F.expr(f"min(`{a_code}`) AS __min_code"), F.expr(f"count(DISTINCT `{a_code}`) AS __candidates"))
    )
    tagged = df.withColumn("__in_scope", F.coalesce(where, F.lit(False)))
    joined = tagged.join(lookup, (tagged[name] == lookup["__name"]) & tagged["__in_scope"], "left")
    return joined.selectExpr(
        *[f"`{c}`" for c in df.columns if c != code],
        f"`{code}` AS source_code",
        f"coalesce(__min_code, `{code}`) AS `{code}`",
        "CAST(CASE WHEN __in_scope THEN coalesce(__candidates, 0) END AS BIGINT) AS candidates",
        "CASE WHEN NOT __in_scope THEN CAST(NULL AS STRING) WHEN __candidates IS NULL THEN 'unmatched' "
        "WHEN __candidates = 1 THEN 'matched' ELSE 'ambiguous' END AS status",
    )


def attach_aligned(left: DataFrame, right: DataFrame, ordinal: str = "ordinal") -> DataFrame:
    """Put two tables side by side row for row on an explicit ordinal; the shorter is padded."""
    return left.join(right, ordinal, "full")
