"""Data-quality audits over registry tables.

Each audit returns its findings as rows, so a job can write them as a table
and count them without failing.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.functions.text import ascii_fold, differs_ignore_case
from areastats.session import ship_package, stored

#: Column sets are counted in blocks of about so many rows; no group of equal rows in a block is larger.
ROWS_PER_BLOCK = 200_000
#: Stands for the size of a set's largest group among its dependents.
LARGEST = -1


def audit_dependency(df: DataFrame, key: str, value: str, alias: str | None = None) -> DataFrame:
    """Keys that map to more than one value, with those values.

    NULL counts as a value, and a NULL key forms a group of its own that is
    always reported.  Values are compared exactly and listed ascending by
    code point, NULL last.  Pairs are made distinct first (partial
    aggregation), so only the distinct values of a key are ever gathered.
    """
    alias = alias or value + "s"
    pairs = df.select(key, value).distinct()
    grouped = pairs.groupBy(key).agg(
        F.count(F.lit(1)).alias("__n"),
        F.sort_array(F.collect_list(value)).alias("__values"),
        F.max(F.col(value).isNull().cast("int")).alias("__has_null"),
    )
    values = F.when(
        F.col("__has_null") == 1, F.concat(F.col("__values"), F.array(F.lit(None).cast("string")))
    ).otherwise(F.col("__values"))
    return grouped.where((F.col("__n") > 1) | F.col(key).isNull()).select(key, values.alias(alias))


def _violations(hashed: DataFrame, pairs: Sequence[tuple[tuple[int, ...], int]]) -> list[int]:
    """For each (columns, dependent) the rows to remove so that equal columns imply an equal dependent."""
    numbered = [{"pair": i, "columns": list(columns), "dependent": d} for i, (columns, d) in enumerate(pairs)]
    given = F.from_json(F.lit(json.dumps(numbered)), "array<struct<pair: int, columns: array<int>, dependent: int>>")
    entries = F.transform(given, lambda p: F.struct(
        p["pair"].alias("pair"), F.xxhash64(F.transform(p["columns"], lambda i: F.get("h", i))).alias("key"),
        F.get("h", p["dependent"]).alias("value"),
    ))
    broken = (
        hashed.select(F.array(*hashed.columns).alias("h")).select(F.inline(entries)).groupBy("pair", "key", "value").count()
        .groupBy("pair", "key").agg((F.sum("count") - F.max("count")).alias("broken")).groupBy("pair").agg(F.sum("broken").alias("broken"))
    )
    found = {row.pair: row.broken for row in broken.collect()}
    return [found[i] for i in range(len(pairs))]


def _repeated(key: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups of two or more rows, numbered from 0, and their rows: a row alone breaks no rule."""
    _, group, size = np.unique(key, return_inverse=True, return_counts=True)
    several = size > 1
    kept = several[group]
    return (np.cumsum(several) - 1)[group[kept]], rows[kept]


def _starts(ordered: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))


def _broken(key: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row of ``values`` how many entries differ from the most frequent one of their group."""
    groups, size = int(key.max()) + 1, int(values.max()) + 1
    pairs = np.sort((np.arange(len(values))[:, None] * groups + key) * size + values, axis=1).ravel()
    first = _starts(pairs)
    counts = np.diff(first, append=len(pairs))
    group = pairs[first] // size
    start = _starts(group)
    kept = np.bincount(group[start] // groups, np.maximum.reduceat(counts, start), len(values))
    return len(key) - kept.astype("int64")


def _count_sets(sets: dict[tuple[int, ...], set[int]], codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(number of the set in order, dependent, violations) where there are any; for dependent ``LARGEST`` the rows of the set's largest group."""
    sizes = codes.max(axis=1) + 1
    # Groups by the first 0, 1, 2... columns of the current set; the next set in order shares most of them.
    groups = [(np.zeros(codes.shape[1], "int64"), np.arange(codes.shape[1]))]
    last: tuple[int, ...] = ()
    for number, columns in enumerate(sorted(sets)):
        shared = len(commonprefix([last, columns]))
        del groups[shared + 1:]
        for c in columns[shared:]:
            key, rows = groups[-1]
            groups.append(_repeated(key * sizes[c] + codes[c, rows], rows) if len(rows) else (key, rows))
        last = columns
        key, rows = groups[-1]
        if LARGEST in sets[columns]:
            yield number, LARGEST, int(np.bincount(key).max()) if len(key) else 1
        dependents = sorted(sets[columns] - {LARGEST})
        if len(key) and dependents:
            broken = _broken(key, codes[np.ix_(dependents, rows)])
            yield from ((number, d, n) for d, n in zip(dependents, broken.tolist()) if n)


def _count_block(by: dict[int, dict[tuple[int, ...], set[int]]], batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What ``_count_sets`` finds in the rows of one block, for the sets of each way of dealing."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    *columns, ways = (column.to_numpy() for column in pa.Table.from_batches(batches).columns)
    found = []
    for way, sets in by.items():
        rows = np.flatnonzero(ways == way)
        if len(rows):
            codes = np.stack([np.unique(column[rows], return_inverse=True)[1] for column in columns])
            found += [(way, *counted) for counted in _count_sets(sets, codes)]
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(x, "int64") for x in zip(*found)], ["way", "set", "dependent", "n"])


class _Blocks:
    """The rows dealt out in blocks by the values of some columns, each way kept for the next sets."""

    def __init__(self, hashed: DataFrame, n: int) -> None:
        self.hashed, self.n = hashed, n
        self.ways: list[tuple[int, ...]] = []
        #: Rows dealt out, with the numbers of the ways they were dealt.
        self.dealt: list[tuple[range, DataFrame]] = []

    def _deal(self, ways: list[tuple[int, ...]]) -> None:
        first = len(self.ways)
        self.ways += ways
        # No columns: rows lie anywhere.
        keys = [F.xxhash64(*map(str, way)) if way else F.col("row") for way in ways]
        copies = F.inline(F.array(*[F.struct(F.lit(first + i).cast("long").alias("way"), key.alias("key")) for i, key in enumerate(keys)]))
        parts = max(2 * self.hashed.sparkSession.sparkContext.defaultParallelism, len(ways) * self.n // ROWS_PER_BLOCK)
        rows = self.hashed.withColumn("row", F.monotonically_increasing_id()).select(*self.hashed.columns, copies)
        self.dealt.append((range(first, len(self.ways)), rows.repartition(parts, "way", "key").drop("key").persist()))

    def count(self, by: dict[tuple[int, ...], dict[tuple[int, ...], set[int]]]) -> dict[tuple[tuple[int, ...], int], int]:
        """Sums over all blocks of what ``_count_sets`` finds, for sets listed by the columns that deal out the rows.

        Violations are exact if those columns belong to the set, as equal rows then meet in one block; else the sum is
        a lower bound.  The sum of the largest groups is an upper bound of the largest.  What is missing is 0.
        """
        if new := [way for way in by if way not in self.ways]:
            self._deal(new)
        found = []
        for numbers, rows in self.dealt:
            if wanted := {i: by[self.ways[i]] for i in numbers if self.ways[i] in by}:
                found.append(rows.mapInArrow(partial(_count_block, wanted), "way long, set long, dependent long, n long"))
        if not found:
            return {}
        ordered = {self.ways.index(way): sorted(sets) for way, sets in by.items()}
        sums = reduce(DataFrame.union, found).groupBy("way", "set", "dependent").agg(F.sum("n").alias("n")).collect()
        return {(ordered[r.way][r.set], r.dependent): r.n for r in sums}

    def release(self) -> None:
        for _, rows in self.dealt:
            rows.unpersist()


class _KnownViolations:
    """Bounds for the violations of larger sets, from those counted for smaller ones."""

    def __init__(self, n: int) -> None:
        self.n = n
        self.least: dict[tuple[tuple[int, ...], int], int] = {}
        self.most: dict[tuple[tuple[int, ...], int], int] = {}

    def add(self, least: dict[tuple[tuple[int, ...], int], int], exact: dict[tuple[tuple[int, ...], int], int]) -> None:
        self.least |= least | exact
        self.most |= exact

    def at_least(self, columns: tuple[int, ...], dependent: int) -> int:
        """For every column c of the set: violations of the rest for the dependent, less those of the rest for c.

        Once the rows are gone that keep the rest from determining c, and c with the rest from determining
        the dependent, the rest alone determines the dependent.
        """
        pair = columns, dependent
        if pair not in self.least:
            rests = _one_smaller(columns)
            self.least[pair] = max([0, *(self.least.get((rest, dependent), 0) - self.at_most(rest, c) for rest, c in rests)])
        return self.least[pair]

    def at_most(self, columns: tuple[int, ...], dependent: int) -> int:
        """A column more never adds violations."""
        pair = columns, dependent
        if pair not in self.most:
            self.most[pair] = min([self.n, *(self.at_most(rest, dependent) for rest, _ in _one_smaller(columns))])
        return self.most[pair]


def _one_smaller(columns: tuple[int, ...]) -> list[tuple[tuple[int, ...], int]]:
    """Each column of the set, after the set without it."""
    return [(columns[:i] + columns[i + 1:], c) for i, c in enumerate(columns)]


def column_dependencies(df: DataFrame, max_share: float = 0.05, pairs_per_job: int = 2_000) -> DataFrame:
    """Which columns determine which others, when up to ``max_share`` of the rows may break the rule.

    One row (determinant, dependent, violations) per column and smallest set of
    columns that determines it; ``violations`` is the number of rows to remove
    for the rule to hold exactly.  An empty set means a nearly constant column.
    NULL equals NULL; values are compared by their 64-bit hashes.

    Sets grow by one column at a time.  A set is only counted for a column that
    none of its subsets determines, so known rules are never looked at again,
    and only if the violations of its subsets leave it a chance.
    What comes to the driver depends on the number of columns alone.

    Most sets hold a few columns whose values spread the rows well.  Rows dealt
    out by these are counted block by block, without a shuffle for each set.
    Other sets have a group too large for one block: violations within blocks
    rule most of them out, and the rest are counted by a shuffle.
    """
    names = sorted(df.columns)
    ship_package(df.sparkSession)
    hashed = stored(df.select(*[F.xxhash64(F.col(c).isNull(), F.col(c)).alias(str(i)) for i, c in enumerate(names)]))
    n = hashed.count()
    blocks = _Blocks(hashed, n)
    allowed = max_share * n
    rules: list[tuple[list[str], str, int]] = []
    # Sets that spread the rows, with a bound of their largest group.
    spread: dict[tuple[int, ...], int] = {}
    known = _KnownViolations(n)
    asked: dict[tuple[int, ...], set[int]] = {(): set(range(len(names)))} if n else {}
    try:
        while asked:
            # Smaller sets already tell that the other pairs have too many violations.
            undecided = {s: {d for d in dependents if known.at_least(s, d) <= allowed} for s, dependents in asked.items()}
            ways = {columns: _best_spread(columns, spread) for columns in asked}
            unknown = {s: undecided[s] | {LARGEST} for s, way in ways.items() if way is None}
            bounds = blocks.count({(): unknown} if unknown else {})
            spread |= {s: bounds[s, LARGEST] for s in unknown if bounds[s, LARGEST] <= min(n // 8, ROWS_PER_BLOCK)}
            by: dict[tuple[int, ...], dict[tuple[int, ...], set[int]]] = {}
            # Violations of what may be a rule, and the pairs that only a shuffle can count.
            exact: dict[tuple[tuple[int, ...], int], int] = {}
            left = []
            for columns, dependents in undecided.items():
                possible = {d for d in dependents if bounds.get((columns, d), 0) <= allowed}
                way = ways[columns] or (columns if columns in spread else None)
                if way and possible:
                    by.setdefault(way, {})[columns] = possible
                    exact |= {(columns, d): 0 for d in possible}
                elif possible:
                    left += [(columns, d) for d in sorted(possible)]
            exact |= blocks.count(by)
            for start in range(0, len(left), pairs_per_job):
                some = left[start: start + pairs_per_job]
                exact |= zip(some, _violations(hashed, some))
            known.add(bounds, exact)
            # Sets of this size that don't determine a column.
            failing: dict[int, set[tuple[int, ...]]] = {d: set() for d in range(len(names))}
            for columns, dependents in asked.items():
                for d in dependents:
                    if exact.get((columns, d), n) <= allowed:
                        rules.append(([names[i] for i in columns], names[d], exact[columns, d]))
                    else:
                        failing[d].add(columns)
            asked = {}
            for d, sets in failing.items():
                for columns in _one_larger(sets, set(range(len(names))) - {d}):
                    asked.setdefault(columns, set()).add(d)
    finally:
        blocks.release()
    return df.sparkSession.createDataFrame(rules, "determinant array<string>, dependent string, violations long")


def _best_spread(columns: tuple[int, ...], spread: dict[tuple[int, ...], int]) -> tuple[int, ...] | None:
    """The part of ``columns`` that spreads the rows best, if any does."""
    return min((s for s in spread if set(s) <= set(columns)), key=lambda s: (spread[s], s), default=None)


def _one_larger(sets: set[tuple[int, ...]], columns: Iterable[int]) -> list[tuple[int, ...]]:
    """The sets of one more column of which all subsets of the old size are among ``sets``."""
    larger = ((*s, c) for s in sets for c in columns if not s or c > s[-1])
    return sorted(s for s in larger if all(part in sets for part in combinations(s, len(s) - 1)))


def audit_all_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows in which every listed column is NULL, all columns unchanged."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNull()
    return df.where(cond)


def audit_distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each listed column's distinct values, NULL included: (column, value) rows."""
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("__cv")
    )
    return stacked.select("__cv.column", "__cv.value").distinct()


def audit_name_mismatch(
    fact: DataFrame,
    dimension: DataFrame,
    key: str,
    fact_name: str,
    dimension_name: str,
    keep: Sequence[str],
    fold: bool = False,
) -> DataFrame:
    """Fact rows whose name differs, ignoring case, from the dimension's name for the same code.

    Codes missing from the dimension and NULL names on either side are not
    reported.  With ``fold`` both names are ASCII-folded before comparing.
    Output: ``keep`` columns, the key, ``registry_department`` and
    ``model_department`` (both as stored).
    """
    dim = dimension.select(F.col(key), F.col(dimension_name).alias("model_department"))
    joined = fact.select(*keep, key, F.col(fact_name).alias("registry_department")).join(dim, key, "inner")
    a, b = F.col("registry_department"), F.col("model_department")
    differs = F.coalesce(differs_ignore_case(a, b), F.lit(False))
    found = joined.where(differs)
    if fold:
        # Names equal ignoring case stay equal after folding, and the rest repeat a few spellings:
        # each distinct pair of names is folded once.
        pairs = found.select("registry_department", "model_department").distinct()
        differing = pairs.where(F.coalesce(differs_ignore_case(ascii_fold(a), ascii_fold(b)), F.lit(False)))
        found = found.join(differing, ["registry_department", "model_department"], "left_semi")
    return found.select(*keep, key, "registry_department", "model_department")
