"""Mixing sources to target weights by hierarchical budgeting.

The levels (say domain, language, source) form a tree with documents at its
leaves.  A token budget is divided from the root down in proportion to weights.
A branch that has less than its part gives the rest to its siblings, and only
when they are all used up does the shortage reach the level above: each node's
part is capped by what its whole subtree can supply.  One window per level
solves this, over one row per node.

Each leaf then takes a prefix of its documents in a seeded random order, whole
passes first when its part exceeds its tokens.  The cut is found from token
sums in 4,096 slices of the order and a running sum inside one slice, so the
largest source is never sorted in one task.

Everything is built-in Spark functions.  The leaf table is broadcast only after
its row count is checked.

Defined results: NULL levels form leaves of their own; documents without
tokens, and NULL texts, are taken with the first pass of their leaf's prefix;
rows with equal ids share one place in the order and are taken together, or
not at all; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4096
BROADCAST_LEAVES = 100_000


def word_count(text: str = "text") -> Column:
    """Words of a whole text, as a measure of its tokens."""
    return F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"\s+"), "")).cast("long")


def _weight(path: Sequence[str], weights: Mapping[tuple[str, ...], float]) -> Column:
    """The weight of the node at ``path``; nodes that are not listed weigh 1."""
    own = {key: value for key, value in weights.items() if len(key) == len(path)}
    if any(value <= 0 for value in own.values()):
        raise ValueError("weights must be positive")
    if not own:
        return F.lit(1.0)
    listed = F.create_map(*[x for k, v in own.items() for x in (F.array(*map(F.lit, k)), F.lit(float(v)))])
    names = F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in path])
    return F.coalesce(F.try_element_at(listed, names), F.lit(1.0))


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float], budget: Column, max_passes: int
) -> DataFrame:
    """``leaves`` (levels, tokens) with ``part``: the tokens each leaf is to supply."""
    nodes = leaves.withColumn("__parent_part", budget.cast("double"))
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        totals = (
            nodes.groupBy(*path)
            .agg(F.sum("tokens").alias("__tokens"), F.first("__parent_part").alias("__given"))
            .withColumn("__supply", F.col("__tokens").cast("double") * max_passes)
            .withColumn("__weight", _weight(path, weights))
        )
        # Siblings in the order in which a rising common rate uses them up.
        siblings = Window.partitionBy(*(levels[: depth - 1] or [F.lit(0)])).orderBy(
            F.col("__supply") / F.col("__weight"), *[F.col(c).asc_nulls_first() for c in path]
        )
        before = siblings.rowsBetween(Window.unboundedPreceding, -1)
        onward = siblings.rowsBetween(0, Window.unboundedFollowing)
        rate = (F.col("__given") - F.coalesce(F.sum("__supply").over(before), F.lit(0.0))) / F.sum("__weight").over(onward)
        # The first sibling that is not used up has the highest rate of those left; it holds for all of them.
        shared = totals.withColumn("__rate", rate).withColumn(
            "__full", F.col("__supply") <= F.col("__rate") * F.col("__weight")
        )
        level_rate = F.max(F.when(~F.col("__full"), F.col("__rate"))).over(
            siblings.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        parts = shared.withColumn(
            "__part", F.when(F.col("__full"), F.col("__supply")).otherwise(level_rate * F.col("__weight"))
        ).select(*[F.col(c).alias(f"__{i}") for i, c in enumerate(path)], "__part")
        same = [F.col(c).eqNullSafe(F.col(f"__{i}")) for i, c in enumerate(path)]
        nodes = nodes.join(parts, same).select(*leaves.columns, F.col("__part").alias("__parent_part"))
    return nodes.withColumnRenamed("__parent_part", "part")


def _small(leaves: DataFrame) -> DataFrame:
    """A stored table of leaves, marked for broadcast if it has few enough rows."""
    stored = leaves.checkpoint()
    return F.broadcast(stored) if stored.count() <= BROADCAST_LEAVES else stored


def mix_sources(
    documents: DataFrame,
    levels: Sequence[str],
    weights: Mapping[tuple[str, ...], float],
    budget_share: float = 0.8,
    max_passes: int = 1,
    doc_id: str = "doc_id",
    tokens: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """The chosen documents with ``passes``: how often each is used.

    The budget is ``budget_share`` of all tokens.  A document with passes 2 is
    read in the first two passes through its leaf.
    """
    tokens = word_count() if tokens is None else tokens
    place = F.xxhash64(F.lit(seed), F.col(doc_id))
    # A struct compares equal to another with NULLs at the same places, so leaves join by one column.
    ordered = documents.withColumns({
        "__leaf": F.struct(*levels), "__place": place, "__slice": F.shiftrightunsigned(place, 52).cast("int"),
    })
    slices = ordered.groupBy("__leaf", "__slice").agg(F.sum(tokens).alias("tokens")).checkpoint()
    total = slices.agg(F.sum("tokens")).first()[0] or 0
    leaves = slices.groupBy("__leaf").agg(F.sum("tokens").alias("tokens")).select("__leaf.*", "tokens")
    part, supply = F.col("part"), F.col("tokens")
    parts = leaf_budgets(leaves, levels, weights, F.lit(total * budget_share), max_passes).select(
        F.struct(*levels).alias("__leaf"), part, supply,
        F.when(supply > 0, F.floor(part / supply + 1e-9)).otherwise(1).cast("int").alias("__whole"),
    ).select("__leaf", "__whole", F.greatest(F.floor(part + 1e-6) - F.col("__whole") * supply, F.lit(0)).alias("__rest"))
    # The slice in which the running sum passes what is left after whole passes.
    running = slices.withColumn("__until", F.sum("tokens").over(Window.partitionBy("__leaf").orderBy("__slice")))
    crossed = (
        running.join(parts, "__leaf").where("__until > __rest").groupBy("__leaf")
        .agg(F.min(F.struct("__slice", F.expr("__until - tokens").alias("before"))).alias("cut"))
        .select("__leaf", F.col("cut.__slice").alias("__cut"), F.col("cut.before").alias("__before"))
    )
    plan = _small(parts.join(crossed, "__leaf", "left"))
    inside = Window.partitionBy("__leaf").orderBy("__place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        ordered.select("__leaf", "__slice", "__place", tokens.alias("__tokens"))
        .join(plan, "__leaf").where("__slice = __cut")
        .withColumn("__until", F.col("__before") + F.sum("__tokens").over(inside))
        .where("__until <= __rest").groupBy("__leaf").agg(F.max("__place").alias("__last"))
    )
    final = _small(plan.join(last, "__leaf", "left").drop("__before"))
    # Slices follow the unsigned order of places; inside one slice signed and unsigned order agree.
    in_prefix = (F.col("__slice") < F.col("__cut")) | ((F.col("__slice") == F.col("__cut")) & (F.col("__place") <= F.col("__last")))
    passes = F.col("__whole") + F.when((F.col("__rest") > 0) & in_prefix, 1).otherwise(0)
    return (
        ordered.join(final, "__leaf")
        .withColumn("passes", passes.cast("int"))
        .where("passes > 0")
        .select(*[c for c in documents.columns if c != "passes"], "passes")
    )
