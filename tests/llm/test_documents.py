"""Corpus operators on whole documents against plain versions of the same definitions."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from areastats.llm import fingerprints, line_dedup, mixing, packing, quality_rules, simhash
from areastats.llm.order import attach_next_text

from .conftest import make_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_base_counts(documents, texts, nothing):
    found = {r.doc_id: r for r in quality_rules.apply_quality_rules(documents).collect()}
    for i, text in texts.items():
        text = text or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k: k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated)
        )
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert r.kept == (not r.base_failed)
    assert quality_rules.apply_quality_rules(nothing).count() == 0


def test_common_lines_deplete_a_document(spark):
    menu = "\n".join(make_text(i, 12) for i in range(10))
    rows = [(i, f"{menu}\n{make_text(1000 + i, 20)}", "a") for i in range(30)]
    rows += [(i, make_text(i, 120), "a") for i in range(100, 105)] + [(200 + i, make_text(7777), "b") for i in range(40)]
    found = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    # Copies of one text do not make its own lines common.
    assert {r.doc_id for r in found.where("depleted").collect()} == set(range(30))
    assert {r.doc_id: r.n_removed_lines for r in found.collect()} == {i: 10 if i < 30 else 0 for i, _, _ in rows}
    # The rules hand on the texts that are left.
    assert {r.doc_id: r.text for r in found.collect()} == {i: make_text(1000 + i, 20) if i < 30 else text for i, text, _ in rows}


def test_common_lines_of_many_hosts_are_removed_alike(spark, monkeypatch):
    rows = [(i, f"menu of {i % 3}\n \n{make_text(i, 60)}\nMenu  of {i % 3}", f"host{i % 3}" if i % 3 else None) for i in range(90)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for most in (quality_rules.BROADCAST_LINES, 0):
        monkeypatch.setattr(quality_rules, "BROADCAST_LINES", most)
        found = quality_rules.apply_quality_rules(frame).collect()
        assert {r.doc_id: (r.text, r.n_removed_lines, r.kept) for r in found} == {i: (f" \n{make_text(i, 60)}", 2, True) for i, _, _ in rows}


def test_common_lines_are_removed(spark, documents, nothing):
    menu = [make_text(i, 12) for i in range(10)]
    own = {i: make_text(1000 + i, 24).split("\n") for i in range(30)}
    rows = [(i, "\n".join([menu[0].upper(), *own[i], "", *menu[1:]]), "a") for i in own]
    rows += [(100, "\n".join(menu), "a"), (101, menu[0], "b"), (102, None, "a"), (103, "", "a")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in quality_rules.remove_common_lines(frame).collect()}
    assert found == {**{i: "\n".join([*lines, ""]) for i, lines in own.items()}, 100: "", 101: menu[0], 102: None, 103: ""}
    unchanged = quality_rules.remove_common_lines(documents)
    assert unchanged.columns == documents.columns and unchanged.exceptAll(documents).count() == 0
    assert quality_rules.remove_common_lines(nothing).count() == 0


def test_next_text_in_id_order(documents, texts, nothing):
    rows = attach_next_text(documents.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    order = sorted(texts)
    assert {r.doc_id: r.next_text for r in rows} == {a: texts[b] for a, b in zip(order, order[1:] + order[:1])}
    assert attach_next_text(documents).count() == documents.count() and attach_next_text(nothing).count() == 0


def test_fingerprints(texts):
    whole = {i: fingerprints.fingerprint(t) for i, t in texts.items()}
    assert whole[3] == whole[36] and whole[31] == whole[32] and len({whole[i] for i in range(1, 31)}) == 30
    for i in range(1, 30):
        text, other = texts[i], texts[i + 1]
        edited = fingerprints.fingerprint(text[: -(len(text) // 4)] + other[: len(text) // 4])
        assert fingerprints.likeness(whole[i], edited) > 0.6 > 0.1 > fingerprints.likeness(whole[i], whole[i + 1])
    moved = fingerprints.fingerprint("A new start. " + texts[4])
    assert fingerprints.likeness(whole[4], moved) > 0.6
    assert fingerprints.likeness(whole[32], whole[4]) == 0 and fingerprints.likeness(whole[32], whole[31]) == 1


def test_spans_compare_like_their_texts():
    text, other = "abcabcabd😀xyzabcabd", "zzabcabd😀xq"
    a, b = fingerprints.PrefixHashes(text), fingerprints.PrefixHashes(other)
    for i in range(len(text)):
        for j in range(len(other)):
            same = next((k for k in range(99) if text[i + k: i + k + 1] != other[j + k: j + k + 1] or i + k >= len(text)), 0)
            assert a.common_extension(i, b, j) == same
    assert a.spans(3).tolist() == [a.span(i, 3) for i in range(len(text) - 2)]


def _simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i: i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(documents, texts, nothing):
    expected = {i: _simhash(t) for i, t in texts.items()}
    groups = {i: {i} for i in texts}
    for i in texts:
        for j in texts:
            if (expected[i] ^ expected[j]).bit_count() <= 2 and groups[i] is not groups[j]:
                groups[i] |= groups[j]
                for k in groups[i]:
                    groups[k] = groups[i]
    found = {r.doc_id: r for r in simhash.group_near_duplicates(documents).collect()}
    for i in texts:
        assert found[i].fingerprint % 2**64 == expected[i] and found[i].component_id == min(groups[i])
    kept = {r.doc_id for r in simhash.drop_near_duplicates(documents).collect()}
    assert kept == {None, *(min(g) for g in groups.values())}
    assert simhash.group_near_duplicates(nothing).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c, d = (make_text(i) for i in range(4))
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, c), (None, a), (3, d), (None, d)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (None, c), (3, d)], key=str)


def test_links_reach_along_chains_and_no_further(spark):
    # Each value is two bits from the one before; the last is three from its nearest.
    chain = [0]
    for i in range(12):
        chain.append(chain[-1] ^ (0b11 << (5 * i)))
    values = [*chain, chain[-1] ^ (0b111 << 61)]
    signed = [v - 2**64 if v >> 63 else v for v in values]
    edges = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    found = {r.node: r.component for r in simhash.connected_components(edges).collect()}
    assert found == dict.fromkeys(signed[:-1], min(signed[:-1]))
    masks = [m % 2**64 for m in simhash.covering_masks()]
    assert all(any(not m >> i & 1 and not m >> j & 1 for m in masks) for i in range(64) for j in range(i))


def test_repeated_passages_go_once(spark, documents, texts, nothing):
    a, b, c, d, e, f = (make_text(i, 8, 8) for i in range(6))
    rows = [(1, f"{a}\n{b}\n{c}\n{d}"), (2, f"{e}\n{a.upper()}\n\n{b}\n{c}\n{d}\n{f}"), (3, f"{a}\n{b}"), (4, f"{e}\n{e}\n{e}\n{e}"), (None, f"{a}\n{b}\n{c}"), (5, None)]
    found = {r.doc_id: (r.text, r.n_removed_lines) for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == (rows[0][1], 0) and found[2] == (f"{e}\n{f}", 5) and found[3] == (rows[2][1], 0)
    assert found[4] == (e, 3) and found[None] == (rows[4][1], 0) and found[5] == (None, 0)
    whole = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(documents).collect()}
    # The second copy and the near copy lose what document 3 has.
    assert whole[3] == texts[3] and whole[36] == "" and len(whole[37]) < 100
    assert all(whole[i] == texts[i] for i in texts if i not in (36, 37))
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def test_repeated_passages_inside_lines_and_short_copies_go(spark):
    a, b, c, d, e, f = (make_text(i, 8, 8).capitalize() for i in range(6))
    clauses = ", ".join(make_text(i, 12, 12)[:-1] for i in range(10, 14))
    rows = [
        (1, f"{d} {a} {b}  {c}\n{e}"), (2, f"{e}  {f}\n{f} {a} {b} {c} {d}  {e}\n{d}"), (3, f"{a.upper()} {b} {c}"),
        (4, d), (5, f" {d}"), (6, f"{d}\n{f}"), (7, f"{d}\n\n{f}"), (8, "Yes. No. Yes. No."), (9, "Oh. Yes. No. Yes."),
        (10, f"{clauses}."), (11, f"Before this, {clauses}, and after."), (12, ""), (13, ""),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed_lines) for r in line_dedup.remove_repeated_lines(frame).collect()}
    assert found[2] == (f"{e}  {f}\n{f} {d}  {e}\n{d}", 1) and found[3] == ("", 1)
    assert found[5] == ("", 1) and found[7] == ("", 3)
    assert found[11][1] == 1 and len(found[11][0]) < len(clauses) / 2
    assert all(found[i] == (text, 0) for i, text in rows if i not in (2, 3, 5, 7, 11))


def test_mix_follows_weights_and_shares_shortages(spark, nothing):
    sizes = {("a", "x"): 4000, ("a", "y"): 100, ("b", "x"): 3000, ("b", None): 3000}
    rows = [(k * 100_000 + i, level, leaf, "w " * 5) for k, ((level, leaf), n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, source string, text string")
    mixed = mixing.mix_sources(docs, ["domain", "source"], {("a",): 1, ("b",): 1}, budget_share=0.5)
    taken = {(r.domain, r.source): r["count"] for r in mixed.groupBy("domain", "source").count().collect()}
    # Half of 10,100 is 2,525 for each domain; y has only 100, so x gives the rest.
    assert taken[("a", "y")] == 100 and abs(taken[("a", "x")] - 2425) <= 1
    assert abs(taken[("b", "x")] - 1262) <= 1 and abs(taken[("b", None)] - 1262) <= 1
    twice = mixing.mix_sources(docs, ["domain", "source"], {("a", "y"): 1000, ("b",): 0.001}, budget_share=0.02, max_passes=3)
    passes = {(r.domain, r.source): r.p for r in twice.groupBy("domain", "source").agg(F.sum("passes").alias("p")).collect()}
    assert 195 <= passes[("a", "y")] <= 202
    assert mixing.mix_sources(docs, ["domain", "source"], {}, budget_share=1.0).count() == len(rows)
    assert mixing.mix_sources(nothing, ["lang", "source"], {}).count() == 0


def test_packing_round_trip(documents, texts, nothing):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = packing.pack_documents(documents, file, sequence=256).collect()
    pieces = {(r.doc_id, r.piece): r for r in rows}
    total = 0
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        for piece, start in enumerate(range(0, len(ids), 256)):
            part, r = ids[start: start + 256], pieces[i, piece]
            assert (r.start, r.length, r.ids_crc32) == (start, len(part), zlib.crc32(part.tobytes()))
        assert (i, -(-len(ids) // 256)) not in pieces
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        total += r.length
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= -(-total // 256) + 2
    assert packing.pack_documents(nothing, file).count() == 0


def test_remembered_words_give_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    words = [
        "Word", "wORD.", "word?!", "...", ",", "it's", "IT'S.", "x'.", "'s", "a.b.", "a###.", "Été,", "été", "İz.", "ΣΑΣ.", "ñ;", "e\u0301.", "ºª:", "3.", "B2:",
        "<|endoftext|>", "<|ENDOFTEXT|>.", "endoftext", "😀!", "ß.", "ẞ.", "ſ.", "don't,", "\u00a0A.", "ǅ.", "", "中文。", "中文.", "A\u200b.", "Word.",
    ]
    pick = random.Random(4)
    texts = [*words, *[" ".join(pick.choices(words, k=9)) for _ in range(300)], *["\n".join(pick.choices(words, k=9)) for _ in range(50)]]
    for text, ids in zip(texts, packing.token_ids(texts, file)):
        assert np.frombuffer(ids, dtype="<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("counts", [{2048: 3}, {1: 5000}, {1025: 7, 1023: 3, 500: 9, 523: 4}, {n: n % 7 for n in range(1, 2049)}, {700: 10, 699: 1}])
def test_plans_place_every_piece(counts):
    plan = packing.plan_sequences(counts)
    placed = Counter()
    for number, lengths in plan:
        assert number > 0 and sum(lengths) <= 2048
        for length in lengths:
            placed[length] += number
    assert placed == Counter({n: c for n, c in counts.items() if c})


def test_sums_of_available_lengths():
    counts = {3: 1, 5: 2, 7: 4, 11: 1, 12: 3, 40: 1}
    index = packing.SumIndex(counts, 40)
    for gone in [None, 5, 40, 12, 3, 7, 11]:
        if gone:
            index.take(Counter([gone]), index.counts[gone])
        left = [n for n, c in index.counts.items() if c]
        for size, found in ((1, index.singles), (2, index.pairs), (3, index.triples)):
            sums = Counter(map(sum, itertools.product(left, repeat=size)))
            assert found.tolist() == [sums[total] for total in range(41)]


@pytest.mark.parametrize("seed", range(5))
def test_exact_complements_match_all_combinations(seed):
    rng = random.Random(seed)
    counts = {rng.randrange(1, 60): rng.randrange(1, 4) for _ in range(8)}
    index = packing.SumIndex(counts, 60)
    for length in counts:
        fills = [
            found
            for size in (1, 2, 3)
            for found in itertools.combinations_with_replacement(counts, size)
            if length + sum(found) == 60 and not Counter((length, *found)) - Counter(counts)
        ]
        found = index.complement(length)
        assert (found is None) == (not fills)
        if fills:
            assert tuple(sorted(found)) in {tuple(sorted(f)) for f in fills} and len(found) == len(fills[0])


def test_edited_digest_matches_plain_python(spark, texts, tmp_path):
    from areastats.llm import queries

    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    order = sorted(texts)
    for r in queries.document_fingerprints(spark, str(tmp_path)).collect():
        text = texts[r.doc_id] or ""
        following = texts[order[(order.index(r.doc_id) + 1) % len(order)]] or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
