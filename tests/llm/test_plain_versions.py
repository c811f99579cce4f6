"""Line removal, source mixing and URL rules against plain versions of the same definitions, on random made-up rows."""

from __future__ import annotations

import random
import re
import struct
from collections import defaultdict

import pytest
import xxhash

from areastats.llm import line_dedup, mixing, urls

from .conftest import make_text


def _units(text: str) -> list[tuple[int, int, str]]:
    """(line, place in it, part) of every unit."""
    cut = re.compile(line_dedup._BREAK.replace("\\\\", "\\"), re.ASCII)
    return [(i, k, part) for i, line in enumerate(text.split("\n")) for k, part in enumerate(cut.split(line))]


def _without_repeats(texts: dict[int, str]) -> dict[int, tuple[str, int]]:
    seen, found = set(), {}
    for doc_id, text in sorted(texts.items()):
        units = _units(text)
        compared = [" ".join(part.lower().split()) for _, _, part in units]
        filled = [i for i, part in enumerate(compared) if part]
        gone = set()
        for k in range(max(len(filled) - 2, min(len(filled), 1))):
            window = filled[k: k + 3]
            key = tuple(compared[i] for i in window)
            if key in seen:
                gone |= set(range(window[0], window[-1] + 1))
            seen.add(key)
        lines = defaultdict(list)
        for i, (line, place, part) in enumerate(units):
            if i not in gone:
                lines[line].append(part if place == 0 or lines[line] else part.lstrip())
        # The text starts with the first unit left, as it stands.
        left = "\n".join("".join(parts) for parts in lines.values())
        found[doc_id] = (left, len({units[i][0] for i in gone}))
    return found


@pytest.mark.parametrize("seed", range(2))
def test_repeated_passages_match_a_walk_through_all_texts(spark, seed):
    pick = random.Random(seed)
    sentences = [make_text(i, 5, 5).capitalize() for i in range(14)] + ["Yes.", "", "one two three four five, six seven eight nine ten eleven."]
    texts = {
        i: "".join(part for _ in range(pick.randrange(1, 12)) for part in (pick.choice(sentences), pick.choice([" ", "\n", "\n\n", "  ", "\t"])))
        for i in range(150)
    }
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.text, r.n_removed_lines) for r in line_dedup.remove_repeated_lines(frame).collect()}
    expected = _without_repeats(texts)
    assert sum(n > 0 for _, n in expected.values()) > 10
    for i, (text, removed) in expected.items():
        assert (found[i][0].strip(), found[i][1]) == (text.strip(), removed), (i, texts[i])


def _shares(supplies: dict, weights: dict, given: float) -> dict:
    """``given`` by weight; what one cannot use goes to the others."""
    full: dict = {}
    while True:
        rest = [name for name in supplies if name not in full]
        rate = (given - sum(full.values())) / sum(weights[name] for name in rest) if rest else 0
        now = {name: supplies[name] for name in rest if supplies[name] <= rate * weights[name]}
        if not now:
            return full | {name: rate * weights[name] for name in rest}
        full |= now


@pytest.mark.parametrize(("share", "max_passes"), [(0.3, 1), (0.8, 1), (0.9, 2)])
def test_mix_matches_dividing_the_budget_by_hand(spark, share, max_passes):
    pick = random.Random(7)
    leaves = [("a", "x"), ("a", "y"), ("b", "x"), ("b", None), (None, "z")]
    rows = [(i, *pick.choices(leaves, [40, 2, 20, 9, 1])[0], "w " * pick.randrange(12)) for i in range(3000)]
    weights = {("a",): 1.0, ("b",): 2.5, ("a", "x"): 1.0, ("a", "y"): 4.0}
    docs = spark.createDataFrame(rows, "doc_id long, domain string, source string, text string")
    mixed = mixing.mix_sources(docs, ["domain", "source"], weights, share, max_passes, seed=5)
    found = {r.doc_id: r.passes for r in mixed.collect()}

    tokens = defaultdict(int)
    for _, domain, source, text in rows:
        tokens[domain, source] += len(text.split())
    weight = lambda *path: weights.get(tuple(name or "" for name in path), 1.0)
    domains = {d: sum(n for (e, _), n in tokens.items() if e == d) * max_passes for d, _ in leaves}
    parts = {}
    for domain, part in _shares(domains, {d: weight(d) for d in domains}, share * sum(tokens.values())).items():
        inside = {leaf: n * max_passes for leaf, n in tokens.items() if leaf[0] == domain}
        parts |= _shares(inside, {leaf: weight(*leaf) for leaf in inside}, part)
    place = lambda i: xxhash.xxh64_intdigest(struct.pack("<q", i), xxhash.xxh64_intdigest(struct.pack("<i", 5), 42))
    expected = {}
    for leaf, part in parts.items():
        whole, rest = divmod(int(part + 1e-6), tokens[leaf])
        until = 0
        for i, *_, text in sorted((r for r in rows if r[1:3] == leaf), key=lambda r: place(r[0])):
            until += len(text.split())
            passes = whole + (rest > 0 and until <= rest)
            if passes:
                expected[i] = passes
    assert found == expected


def test_rules_match_trying_every_rule(spark):
    rules = [
        urls.Rule(host, path, verdict)
        for host, path, verdict in [("org", "/", "allow"), ("shop.org", "/a/", "block"), ("w.shop.org", "/", "allow"), ("net", "/b/", "block"), ("p.net", "/b/c", "allow")]
    ]
    pick = random.Random(3)
    hosts, paths = ["org", "shop.org", "W.Shop.org", "x.w.shop.org", "myshop.org", "p.net", "q.P.net", "xp.net"], ["", "/", "/a", "/a/", "/a/b", "/b/", "/b/c/d", "/B/"]
    asked = {pick.choice(["http", "HTTPS", ""]) + pick.choice(["://", "://", ":/"]) + pick.choice(hosts) + pick.choice(paths) + pick.choice(["", "?u=http://org/", "#/a/"]) for _ in range(600)}
    frame = spark.createDataFrame([(u,) for u in asked], "url string")
    for r in urls.judge_urls(frame, rules, urls.fit_url_model(frame.selectExpr("url", "0 AS unwanted"))).collect():
        rest = r.url.partition("://")[2]
        end = min(rest.find(c) % (len(rest) + 1) for c in "/?#")
        host, path = rest[:end].lower(), re.split("[?#]", rest[end:])[0]
        fitting = [x for x in rules if ("." + host).endswith("." + x.host) and path.startswith(x.path)]
        longest = max(reversed(fitting), key=lambda x: len(x.host + x.path), default=None)
        assert (r.host, r.path, r.rule) == (host, path, longest and longest.name), r.url
        assert longest is None or r.verdict == longest.verdict
