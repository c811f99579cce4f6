"""Document fingerprints from prefix polynomial hashes.

A text's prefix hashes are running sums of ``code[i] * base**i`` modulo a
prime.  The difference of two of them, moved back by an inverse power, is the
hash of the span between: any two spans of any two texts compare in constant
time, and binary search over span lengths finds how far two texts agree.

A fingerprint holds, in hexadecimal: the length, the hash of the whole text, a
ladder of prefix hashes at fixed positions about a fifth apart, and the
smallest hashes of all 12-character spans.  The ladder tells how far two texts
agree from the start; the span sketch finds common content wherever it stands.
Memory follows one text, and sketches are made in blocks.

Defined results: a NULL text counts as empty; equal texts have equal
fingerprints; two empty texts are alike (1), an empty and another text are
not (0).
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np

PRIME = (1 << 31) - 1
BASES = (911_382_323, 972_663_749)
SPAN = 12
SKETCH = 32
BLOCK = 1 << 20
#: Ladder positions: every length to 8, then steps of about a fifth.
LADDER = sorted({*range(1, 9), *[int(8 * 2 ** (k / 4)) for k in range(1, 120)]})

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """``base**i`` modulo ``PRIME`` for i below at least ``size``; kept and doubled as needed."""
    table = _powers.get(base, np.ones(1, dtype=np.uint64))
    while len(table) < size:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), PRIME)) % np.uint64(PRIME)])
    _powers[base] = table
    return table


class PrefixHashes:
    """Prefix hashes of one text; spans are given by start and length in characters."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64) + np.uint64(1)
        self.size = len(codes)
        self.sums = []
        for base in BASES:
            terms = codes * _power_table(base, self.size)[: self.size] % np.uint64(PRIME)
            self.sums.append(np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(terms)]))

    def span(self, start: int, length: int) -> int:
        """62-bit hash of one span."""
        value = 0
        for base, sums in zip(BASES, self.sums):
            part = (int(sums[start + length]) - int(sums[start])) % PRIME
            value = value << 31 | part * pow(base, -start, PRIME) % PRIME
        return value

    def spans(self, length: int) -> np.ndarray:
        """Hashes of all spans of one length, in order of their start."""
        value = np.zeros(max(self.size - length + 1, 0), dtype=np.uint64)
        for base, sums in zip(BASES, self.sums):
            part = (sums[length:] - sums[: len(sums) - length]) % np.uint64(PRIME)
            back = _power_table(pow(base, -1, PRIME), len(value))[: len(value)]
            value = value << np.uint64(31) | part * back % np.uint64(PRIME)
        return value

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest common text from the two starts on, by binary search."""
        most = min(self.size - start, other.size - other_start)
        low, high = 0, most
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, middle) == other.span(other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low


def _smallest(text: str) -> np.ndarray:
    """The smallest mixed hashes of all spans of ``SPAN`` characters; the text's start is padded with spaces."""
    padded = " " * (SPAN - 1) + text
    kept = np.empty(0, dtype=np.uint64)
    for start in range(0, len(text), BLOCK):
        values = PrefixHashes(padded[start: start + BLOCK + SPAN - 1]).spans(SPAN)
        values = (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        if len(values) > 8 * SKETCH:
            # Below this value about six sketches' worth is expected; repetitive text may leave fewer distinct ones.
            few = values[values < np.uint64(6 * SKETCH * (1 << 32) // len(values))]
            distinct = np.unique(few)
            values = distinct if len(distinct) >= SKETCH else values
        kept = np.unique(np.concatenate([kept, values]))[:SKETCH]
    return kept


def fingerprint(text: str | None) -> str:
    """``length-whole-ladder-sketch`` of a whole text, in hexadecimal."""
    text = text or ""
    hashes = PrefixHashes(text)
    rungs = LADDER[: bisect_right(LADDER, hashes.size)]
    ladder = hashes.sums[0][rungs] % np.uint64(PRIME)
    return "-".join([
        f"{hashes.size:x}",
        f"{hashes.span(0, hashes.size):016x}",
        ladder.astype(">u4").tobytes().hex(),
        _smallest(text).astype(">u4").tobytes().hex(),
    ])


def likeness(one: str, other: str) -> float:
    """Share of the longer text that two fingerprints have in common, 0 to 1."""
    if one == other:
        return 1.0
    (n, _, ladder, sketch), (m, _, other_ladder, other_sketch) = one.split("-"), other.split("-")
    n, m = int(n, 16), int(m, 16)
    if not n or not m:
        return 0.0
    rungs = min(len(ladder), len(other_ladder)) // 8
    low, high = 0, rungs
    while low < high:
        middle = (low + high + 1) // 2
        if ladder[8 * middle - 8: 8 * middle] == other_ladder[8 * middle - 8: 8 * middle]:
            low = middle
        else:
            high = middle - 1
    start = LADDER[low - 1] if low else 0
    a, b = ({s[i: i + 8] for i in range(0, len(s), 8)} for s in (sketch, other_sketch))
    union = sorted(a | b)[:SKETCH]
    jaccard = sum(value in a and value in b for value in union) / len(union)
    common = (n + m) * jaccard / (1 + jaccard)
    return min(1.0, max(start, common) / max(n, m))
