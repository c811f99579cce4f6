"""Every named query runs to completion over the odd tables (NULLs, repeated rows and keys)."""

from __future__ import annotations

import inspect

import pytest

from areastats import queries

NAMED = sorted(
    name
    for name, fn in vars(queries).items()
    if inspect.isfunction(fn) and fn.__module__ == queries.__name__ and not name.startswith("_")
)


@pytest.mark.parametrize("name", NAMED)
def test_query_runs_on_odd_tables(spark, odd, name):
    df = getattr(queries, name)(spark, odd)
    rows = df.collect()
    assert len(df.columns) == len(set(df.columns))
    assert all(len(r) == len(df.columns) for r in rows)
