"""The tree of common beginnings of conversations, and what each branch holds.

Every distinct sequence of first turns is a node; the conversations that begin
with it are its members.  Nodes are found without comparing texts: each turn at
its place gives 128 random-looking bits, and a sequence is the exclusive or of
its turns' bits, which is a running aggregate.

What lies below a node is summed by splitting the tree at centroids.  A tree is
cut at a node that holds about half of it: the sum below the cut goes to all
nodes from there to the top, and the parts are split in the same way.  So no
chain of turns is climbed one by one, however long.  Spark splits all large
trees at once, in rounds, until each part fits a task; tasks finish the rest.

NULL roles and texts count as empty.  Turns stand in the order of their number,
NULL first; turns with equal numbers in the order of a hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areastats.session import stored

#: Turns of a conversation that are numbered together; longer conversations are spread over tasks.
SLICE_TURNS = 4_096
#: Turns below which a part of the tree is summed within one task.
PART_TURNS = 100_000

ROOT = "named_struct('a', 0L, 'b', 0L)"


def _carry(rows: DataFrame, **totals: Column) -> DataFrame:
    """``rows`` with each aggregate of ``totals`` over the earlier slices of their conversation, and its length."""
    conversation = Window.partitionBy("conv_id")
    earlier = conversation.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    combine = {"turns": F.sum}
    slices = rows.groupBy("conv_id", "slice").agg(F.count("*").alias("turns"), *[t.alias(n) for n, t in totals.items()])
    carried = [F.coalesce(combine.get(n, F.bit_xor)(n).over(earlier), F.lit(0)).alias(f"before_{n}") for n in ("turns", *totals)]
    return rows.join(
        slices.select("conv_id", "slice", F.sum("turns").over(conversation).alias("length"), *carried), ["conv_id", "slice"]
    )


def beginnings(turns: DataFrame) -> DataFrame:
    """For each turn the sequence that ends with it.

    (conv_id, depth, id, parent, n_bytes, length): ``id`` and ``parent`` stand
    for the sequences with and without the turn, ``n_bytes`` is the size of its
    text and ``length`` the number of turns of the conversation.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    hashed = turns.select(
        "conv_id", "turn", F.xxhash64(*said).alias("x"), F.xxhash64(F.lit(1), *said).alias("y"),
        F.octet_length(said[1]).cast("long").alias("n_bytes"),
        F.coalesce(F.floor(F.col("turn") / SLICE_TURNS), F.lit(-(2**63))).alias("slice"),
    )
    ordered = Window.partitionBy("conv_id", "slice").orderBy("turn", "x", "y")
    placed = _carry(hashed.withColumn("place", F.row_number().over(ordered))).select(
        "conv_id", "slice", "length", "n_bytes", (F.col("before_turns") + F.col("place")).alias("depth"), "x", "y"
    ).withColumns({"x": F.xxhash64("depth", "x", "y"), "y": F.xxhash64("y", "x", "depth")})
    running = Window.partitionBy("conv_id", "slice").orderBy("depth")
    sums = _carry(placed.drop("length"), x_all=F.bit_xor("x"), y_all=F.bit_xor("y")).select(
        "conv_id", "depth", "n_bytes", "length", "x", "y",
        F.bit_xor("x").over(running).bitwiseXOR(F.col("before_x_all")).alias("a"),
        F.bit_xor("y").over(running).bitwiseXOR(F.col("before_y_all")).alias("b"),
    )
    without = F.struct(F.col("a").bitwiseXOR(F.col("x")).alias("a"), F.col("b").bitwiseXOR(F.col("y")).alias("b"))
    return sums.select(
        "conv_id", "depth", F.struct("a", "b").alias("id"),
        F.when(F.col("depth") == 1, F.expr(ROOT)).otherwise(without).alias("parent"), "n_bytes", "length",
    )


def subtree_sums(parents: Sequence[int], values: Sequence[Sequence[int]]) -> list[list[int]]:
    """For each column of ``values`` the sums over each node and all below it, by centroid decomposition.

    ``parents`` holds each node's parent, which comes before it, or -1 for the
    top of a tree.
    """
    sums = [[0] * len(parents) for _ in values]
    trees: dict[int, list[int]] = {}
    top = list(range(len(parents)))
    for node, parent in enumerate(parents):
        if parent >= 0:
            top[node] = top[parent]
        trees.setdefault(top[node], []).append(node)
    waiting = list(trees.values())
    while waiting:
        nodes = waiting.pop()
        size = dict.fromkeys(nodes, 1)
        for node in reversed(nodes[1:]):
            size[parents[node]] += size[node]
        centroid = next(node for node in reversed(nodes) if 2 * size[node] >= len(nodes))
        parts, above = {centroid: [centroid]}, []
        part = {centroid: centroid}
        for node in nodes:
            parent = parents[node]
            if node != centroid and parent in part:
                part[node] = node if parent == centroid else part[parent]
                parts.setdefault(part[node], []).append(node)
            elif node != centroid:
                above.append(node)
        for total, column in zip(sums, values):
            below = sum(column[node] for node in part)
            node = centroid
            total[node] += below
            while node != nodes[0]:
                node = parents[node]
                total[node] += below
        del parts[centroid]
        waiting += parts.values()
        if above:
            waiting.append(above)
    return sums


def _split_large_parts(nodes: DataFrame, places: DataFrame, values: Sequence[str], part_turns: int) -> DataFrame:
    """Cut every part that weighs over ``part_turns`` at its centroid, again and again.

    ``nodes`` get ``part``, the top of the part they are left in (NULL for
    those that were cut out), and ``added_*``, what lies below later cuts.  A
    node's weight counts the turns of its members from it on, so it's known
    before anything is summed.
    """
    added = [f"added_{v}" for v in values]
    state = stored(nodes.withColumns({"part": F.expr(ROOT), **{a: F.lit(0).cast("long") for a in added}}))
    done = []
    while True:
        heavy = state.groupBy("part").agg(F.max("weight").alias("total")).where(F.col("total") > part_turns)
        if heavy.isEmpty():
            break
        centroids = (
            state.join(heavy, "part").where("2 * weight >= total")
            .groupBy("part").agg(F.min(F.struct("weight", -F.col("depth"), "id", "conv_id", "depth")).alias("c"))
            .select("part", F.col("c.id").alias("cut"), F.col("c.conv_id").alias("cut_conv"), F.col("c.depth").alias("cut_depth"), F.col("c.weight").alias("cut_weight"))
        )
        # One look-up tells where a node stands: which node below the cut it belongs to, or whether it is on the way up from the cut.
        deeper = F.col("depth") > F.col("cut_depth")
        looked_up = state.join(centroids, "part").withColumns({
            "at_conv": F.when(deeper, F.col("conv_id")).otherwise(F.col("cut_conv")),
            "at_depth": F.when(deeper, F.col("cut_depth") + 1).otherwise(F.col("depth")),
        }).join(
            places.select(F.col("conv_id").alias("at_conv"), F.col("depth").alias("at_depth"), F.col("id").alias("at"), F.col("parent").alias("at_parent")),
            ["at_conv", "at_depth"], "left",
        ).withColumns({
            "below": F.coalesce(deeper & (F.col("at_parent") == F.col("cut")), F.lit(False)),
            "above": ~deeper & ((F.col("depth") == 0) | F.coalesce(F.col("at") == F.col("id"), F.lit(False))),
        })
        marked = stored(looked_up)
        is_cut = F.col("id") == F.col("cut")
        sums = marked.where(F.col("below") | is_cut).groupBy("part").agg(*[F.sum(v).alias(f"sum_{v}") for v in values])
        split = marked.join(sums, "part").select(
            *nodes.drop("weight").columns,
            (F.col("weight") - F.when(F.col("above"), F.col("cut_weight")).otherwise(0)).alias("weight"),
            F.when(is_cut, None).when(F.col("below"), F.col("at")).otherwise(F.col("part")).alias("part"),
            *[(F.col(f"added_{v}") + F.when(F.col("above"), F.col(f"sum_{v}")).otherwise(0)).alias(f"added_{v}") for v in values],
        )
        light = state.join(heavy, "part", "left_anti")
        done.append(light.select(*state.columns))
        state = stored(split.select(*state.columns))
        done.append(state.where("part IS NULL"))
        state = state.where("part IS NOT NULL")
    return reduce(DataFrame.unionByName, done, state)


def _sum_parts(values: Sequence[str]):
    """Add what lies below each node within its part; rows come sorted by part and depth."""
    def summed(frame: pd.DataFrame) -> pd.DataFrame:
        ids = list(zip(frame["a"], frame["b"]))
        place = {node: i for i, node in enumerate(ids)}
        parts = list(zip(frame["part_a"], frame["part_b"]))
        parents = [
            -1 if node == part else place[parent]
            for node, part, parent in zip(ids, parts, zip(frame["parent_a"], frame["parent_b"]))
        ]
        below = subtree_sums(parents, [frame[v].tolist() for v in values])
        return frame[["a", "b"]].assign(**{f"below_{v}": b for v, b in zip(values, below)})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = pd.DataFrame()
        for frame in frames:
            waiting = pd.concat([waiting, frame], ignore_index=True)
            last = (waiting["part_a"] == waiting["part_a"].iloc[-1]) & (waiting["part_b"] == waiting["part_b"].iloc[-1])
            if not last.all():
                yield summed(waiting[~last])
                waiting = waiting[last]
        if len(waiting):
            yield summed(waiting)

    return run


def add_subtree_sums(nodes: DataFrame, places: DataFrame, values: Sequence[str], part_turns: int = PART_TURNS) -> DataFrame:
    """``nodes`` with each of ``values`` replaced by its sum over the node and all below it."""
    split = stored(_split_large_parts(nodes, places, values, part_turns))
    within = (
        split.where("part IS NOT NULL")
        .withColumn("parent", F.coalesce("parent", "id"))
        .select("part", "depth", *values, "id.*", *[F.col(f"{c}.{x}").alias(f"{c}_{x}") for c in ("parent", "part") for x in "ab"])
        .repartition("part").sortWithinPartitions("part", "depth").drop("part", "depth")
        .mapInPandas(_sum_parts(values), "a long, b long, " + ", ".join(f"below_{v} long" for v in values))
        .select(F.struct("a", "b").alias("id"), *[f"below_{v}" for v in values])
    )
    return split.join(within, "id", "left").select(
        *[c for c in nodes.columns if c not in values],
        *[(F.col(f"added_{v}") + F.coalesce(f"below_{v}", F.lit(0))).alias(v) for v in values],
    )


def _digest_lists(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the pieces of each node's list, joined by commas; they come in order, so a list of any length streams through."""
    node, digest = None, None
    for frame in frames:
        rows = []
        for a, b, text in zip(frame["a"], frame["b"], frame["ids"]):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node:
                    rows.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            digest.update(text.encode())
        yield pd.DataFrame(rows, columns=["a", "b", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["a", "b", "ends_sha256"])


def _ends(ended: DataFrame) -> DataFrame:
    """(id, ends_sha256) of the nodes at which conversations (id, conv_id) end."""
    return (
        ended.groupBy("id", F.expr("conv_id div 1024").alias("piece"))
        .agg(F.concat_ws(",", F.array_sort(F.collect_list("conv_id")).cast("array<string>")).alias("ids"))
        .repartition("id").sortWithinPartitions("id", "piece").select("id.*", "ids")
        .mapInPandas(_digest_lists, "a long, b long, ends_sha256 string")
        .select(F.struct("a", "b").alias("id"), "ends_sha256")
    )


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per node of the tree of common beginnings.

    ``turns`` have conv_id, turn, role and text; ``conversations`` lists all
    conv_ids if some may have no turns.  Each node is named by its depth and
    its smallest member, ``conv_id``:

    - parent_conv_id (NULL for the root), n_convs (members), n_children
    - n_leaves: nodes without children in its branch, itself included
    - saved_tokens: bytes of text in its branch that need no second reading
      when every common beginning is read once
    - ends_sha256: SHA-256 of the ids, in order, of the conversations that
      consist of just this sequence

    Without conversations there are no nodes.
    """
    everyone = (turns if conversations is None else conversations).select("conv_id").distinct()
    places = stored(beginnings(turns))
    found = places.groupBy("id", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
    )
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.expr(ROOT).alias("id"), F.lit(None).cast("struct<a: long, b: long>").alias("parent"), F.lit(0).cast("long").alias("depth"),
        "conv_id", "n_convs", F.lit(0).cast("long").alias("n_bytes"), (F.lit(places.count()) + F.col("n_convs")).alias("weight"),
    )
    nodes = stored(found.unionByName(root))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"))
    valued = nodes.join(children, "id", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)),
        "n_leaves": F.col("n_children").isNull().cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("n_bytes"),
    })
    summed = add_subtree_sums(valued, places, ["n_leaves", "saved_tokens"], part_turns)
    turnless = everyone.join(places.select("conv_id").distinct(), "conv_id", "left_anti").select(F.expr(ROOT).alias("id"), "conv_id")
    ends = _ends(places.where("depth = length").select("id", "conv_id").unionByName(turnless))
    parents = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return summed.join(parents, "parent", "left").join(ends, "id", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
