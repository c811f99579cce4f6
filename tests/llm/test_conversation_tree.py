"""The tree of common beginnings: the same as building it from lists, however it is split."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from areastats.llm import conversation_tree
from areastats.llm.conversation_tree import subtree_sums

TURNS = "conv_id long, turn long, role string, text string, depth string, id string"


def slow_tree(talks: dict[int, list[tuple[str, str]]]):
    members = defaultdict(list)
    for conv, turns in sorted(talks.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for start, convs in members.items():
        branch = [n for n in members if n[: len(start)] == start]
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(start))
        rows.append((
            convs[0], len(start), members[start[:-1]][0] if start else None, len(convs),
            sum(n[:-1] == start for n in members if n),
            sum(not any(m[:-1] == n for m in members if m) for n in branch),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in branch if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=lambda r: r[:2])


def made_up_talks() -> dict[int, list[tuple[str, str]]]:
    """Made-up chats: common beginnings, a long one that others share for a while, copies, and none at all."""
    pick = random.Random(3)
    talks = {}
    for conv in range(-3, 60):
        base = talks[pick.choice(list(talks))] if talks and pick.random() < 0.7 else []
        more = [(pick.choice(["user", "bot"]), pick.choice("aäb") * pick.randint(0, 4)) for _ in range(pick.randint(0, 4))]
        talks[conv] = base[: pick.randint(0, 6)] + more
    talks[60] = [("user", str(i)) for i in range(40)]
    talks |= {61: talks[60][:25] + [("bot", "bye")], 62: talks[60][:33], 63: [("x", "ab"), ("", "")], 64: [("xa", "b")]}
    return talks | {i: talks[5] or talks[63] for i in range(1000, 1030)} | {70: []}


def test_tree_equals_lists_however_it_is_split(spark, monkeypatch):
    talks = made_up_talks()
    rows = [(c, 3 * i if i else None, r or None, t or None, "x", "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    everyone = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    expected = slow_tree(talks)
    for part_turns, slice_turns in ((100_000, 4096), (30, 10)):
        monkeypatch.setattr(conversation_tree, "SLICE_TURNS", slice_turns)
        found = conversation_tree.conversation_tree(turns, everyone, part_turns).collect()
        assert sorted(map(tuple, found), key=lambda r: r[:2]) == expected


def test_odd_tables(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert conversation_tree.conversation_tree(nothing).count() == 0
    # A repeated row is a turn of its own; both copies stand next to each other.
    twice = spark.createDataFrame([(1, 0, "u", "a", "", ""), (1, 0, "u", "a", "", ""), (2, 0, "u", "a", "", "")], TURNS)
    rows = conversation_tree.conversation_tree(twice).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in rows) == [(1, 0, 2, 1), (1, 1, 2, 1), (1, 2, 1, 1)]


def test_sums_over_any_tree():
    pick = random.Random(4)
    for size in (0, 1, 2, 50, 300):
        parents = [-1 if i == 0 or pick.random() < 0.05 else pick.randrange(max(0, i - pick.choice([1, 5, 300])), i) for i in range(size)]
        values = [pick.randint(-5, 9) for _ in parents]
        expected = list(values)
        for node in range(size - 1, -1, -1):
            if parents[node] >= 0:
                expected[parents[node]] += expected[node]
        assert subtree_sums(parents, [values, [1] * size])[0] == expected
