"""Packing documents into sequences of fixed length by exact-complement hashing.

Tokenised documents are cut into pieces no longer than a sequence.  How pieces
combine depends only on how many there are of each length, so the plan is made
from a histogram with one entry per length, whatever the size of the corpus.

The plan takes the longest length first and looks up what fills its gap
exactly in an index of the sums that one, two and three of the lengths still
available make.  A combination found is used as often as its scarcest length
allows, and lengths that run out leave the index.  What has no exact complement is placed by best fit, again in bulk.

The plan's rows say which ranks of a length go where; every piece looks up its
rank.  The plan has at most a few rows per length, so it is broadcast.

Defined results: a NULL text counts as empty and is one piece holding only the
end token; repeated rows are packed as separate pieces.
"""

from __future__ import annotations

import math
import struct
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEQUENCE = 2048
ROWS_PER_RANGE = 50_000
#: Words remembered by one Python worker; the store starts anew when it is full.
REMEMBERED_WORDS = 1_000_000
#: Marks that stand apart from the word before them.
SENTENCE_MARKS = ".,;:!?"
#: Below this character, letters have one lower-case form and no combining signs.
LATIN_END = "\u0250"


class _WordIds(dict):
    """Ids of words as bytes, tokenised when first asked for."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        letters = word.rstrip(SENTENCE_MARKS)
        plain = letters.lower()
        if plain != word and letters.isalpha() and max(letters) < LATIN_END:
            # The same word in another place of a sentence, followed by marks or not.
            ids = self[plain] + (self[word[len(letters):]] if len(letters) < len(word) else b"")
        else:
            # One word at a time: the tokenizer's batch calls start threads beyond the task's own core.
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        self[word] = ids
        return ids


_known: dict[str, _WordIds] = {}


def token_ids(texts: list[str], tokenizer_file: str) -> Iterator[bytes]:
    """Ids of each whole text, as little-endian unsigned 32-bit numbers.

    For tokenizers that ignore case and never join characters over a space, a line
    feed or the end of a word.  Stretches between spaces are tokenised once and
    remembered, and Latin words once for all their capitals and following marks.
    """
    if tokenizer_file not in _known:
        _known[tokenizer_file] = _WordIds(tokenizer_file)
    known = _known[tokenizer_file]
    for text in texts:
        yield b"".join(map(known.__getitem__, text.replace("\n", " ").split(" ")))


def cut_into_pieces(
    documents: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
    sequence: int = SEQUENCE, end_id: int = 0,
) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids and an end id, in pieces of at most ``sequence``."""
    schema = documents.select(F.col(doc_id).alias("doc_id")).schema.fields[0].dataType.simpleString()
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, ids in zip(batch["doc_id"], token_ids(batch["text"].fillna("").tolist(), tokenizer_file)):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * sequence)):
                    part = ids[start: start + 4 * sequence]
                    rows.append((key, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        pieces, f"doc_id {schema}, piece int, start long, length long, ids_crc32 long"
    )


class SumIndex:
    """Available lengths, and how many singles, pairs and triples of them have each sum.

    ``pairs[t]`` and ``triples[t]`` count ordered combinations of different or
    equal lengths with sum ``t``.  When a length runs out, its combinations
    leave both, so a sum that nothing fills any more is known without a search.
    """

    def __init__(self, counts: dict[int, int], sequence: int):
        self.counts, self.sequence = dict(counts), sequence
        self.singles = np.zeros(sequence + 1, dtype=np.int64)
        self.singles[list(counts)] = 1
        self.pairs = np.convolve(self.singles, self.singles)[: sequence + 1]
        self.triples = np.convolve(self.pairs, self.singles)[: sequence + 1]

    def _longer(self, sums: np.ndarray, by: int) -> np.ndarray:
        return np.pad(sums, (by, 0))[: self.sequence + 1]

    def _remove(self, length: int) -> None:
        alone = np.zeros_like(self.singles)
        alone[0] = 1
        once, twice, thrice = (self._longer(alone, n * length) for n in (1, 2, 3))
        self.triples += 3 * (self._longer(self.singles, 2 * length) - self._longer(self.pairs, length)) - thrice
        self.pairs += twice - 2 * self._longer(self.singles, length)
        self.singles -= once

    def take(self, lengths: Counter, times: int) -> None:
        for length, each in lengths.items():
            self.counts[length] -= each * times
            if not self.counts[length]:
                self._remove(length)

    def times(self, lengths: Counter) -> int:
        return min(self.counts.get(length, 0) // each for length, each in lengths.items())

    def pair(self, total: int, besides: tuple[int, ...]) -> tuple[int, ...] | None:
        """Two available lengths with this sum, the most unequal first."""
        if self.pairs[total]:
            half = total // 2 + 1
            for low in np.flatnonzero(self.singles[:half] & self.singles[total - half + 1: total + 1][::-1]).tolist():
                if self.times(Counter((*besides, low, total - low))):
                    return low, total - low
        return None

    def complement(self, length: int) -> tuple[int, ...] | None:
        """One, two or three available lengths that fill the sequence up beside ``length``."""
        gap = self.sequence - length
        if self.singles[gap] and self.times(Counter((length, gap))):
            return (gap,)
        found = self.pair(gap, (length,))
        if found or not self.triples[gap]:
            return found
        for largest in np.flatnonzero(self.singles[: gap + 1] * self.pairs[gap::-1])[::-1].tolist():
            found = self.pair(gap - largest, (length, largest))
            if found:
                return (largest, *found)
        return None


def plan_sequences(counts: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[int, list[int]]]:
    """How to pack ``counts`` pieces by length: (number of sequences, lengths in each)."""
    left = SumIndex({n: c for n, c in counts.items() if c and n < sequence}, sequence)
    plan = [(counts[sequence], [sequence])] if counts.get(sequence) else []
    for length in sorted(left.counts, reverse=True):
        while left.counts[length]:
            found = left.complement(length)
            if not found:
                break
            lengths = Counter((length, *found))
            times = left.times(lengths)
            left.take(lengths, times)
            plan.append((times, sorted(lengths.elements(), reverse=True)))
    # Best fit, longest first: open sequences by gap, each entry (number, lengths).
    gaps: list[int] = []
    opened: dict[int, list[tuple[int, list[int]]]] = {}

    def put(gap: int, number: int, lengths: list[int]) -> None:
        if gap not in opened:
            insort(gaps, gap)
            opened[gap] = []
        opened[gap].append((number, lengths))

    for length in sorted((n for n, c in left.counts.items() if c), reverse=True):
        count = left.counts[length]
        while count:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                number, lengths = opened[gap].pop()
                if not opened[gap]:
                    del opened[gap]
                    gaps.pop(at)
                fits = min(gap // length, count)
                used = min(number, count // fits)
                put(gap - fits * length, used, [*lengths, *[length] * fits])
                if number > used:
                    put(gap, number - used, lengths)
                count -= used * fits
            else:
                fits = min(sequence // length, count)
                put(sequence - fits * length, count // fits, [length] * fits)
                count -= count // fits * fits
    return plan + [entry for entries in opened.values() for entry in entries]


def _slots(plan: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first rank, end rank, first sequence, pieces of this length in each, offset of the first)."""
    rows, used, base = [], Counter(), 0
    for number, lengths in plan:
        offset = 0
        for length, each in Counter(lengths).items():
            rows.append((length, used[length], used[length] + number * each, base, each, offset))
            used[length] += number * each
            offset += length * each
        base += number
    return rows


def pack_pieces(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with ``sequence_id`` and ``offset``.

    Pieces are ranked within their length in ranges of about ``ROWS_PER_RANGE``
    rows, so a length that many pieces share is spread over tasks.
    """
    spark = pieces.sparkSession
    pieces = pieces.checkpoint()
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(
        _slots(plan_sequences(counts, sequence)),
        "length long, first_rank long, end_rank long, first_sequence long, each long, first_offset long",
    )
    ranges = max(1, math.ceil(sum(counts.values()) / ROWS_PER_RANGE))
    ranged = pieces.withColumn("__range", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(ranges)))
    by_length = Window.partitionBy("length").orderBy("__range")
    before = ranged.groupBy("length", "__range").count().select(
        "length", "__range", (F.sum("count").over(by_length) - F.col("count")).alias("__before")
    )
    within = Window.partitionBy("length", "__range").orderBy("doc_id", "piece")
    ranked = (
        ranged.withColumn("__row", F.row_number().over(within) - 1)
        .join(before, ["length", "__range"])
        .withColumn("__rank", F.col("__row") + F.col("__before"))
    )
    return ranked.join(
        F.broadcast(slots.withColumnRenamed("length", "__length")),
        (F.col("length") == F.col("__length")) & (F.col("__rank") >= F.col("first_rank")) & (F.col("__rank") < F.col("end_rank")),
    ).select(
        *pieces.columns,
        (F.col("first_sequence") + F.expr("(__rank - first_rank) div each")).alias("sequence_id"),
        (F.col("first_offset") + F.expr("(__rank - first_rank) % each") * F.col("length")).alias("offset"),
    )


def pack_documents(
    documents: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
    sequence: int = SEQUENCE, end_id: int = 0,
) -> DataFrame:
    """One row per piece of every document: where its ids start, their checksum, and its place in a sequence."""
    return pack_pieces(cut_into_pieces(documents, tokenizer_file, doc_id, text, sequence, end_id), sequence)
