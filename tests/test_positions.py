"""Positional attachment of populations against a plain-Python pairing over the given tables."""

from __future__ import annotations

import unicodedata

import pytest

from areastats.plans import census
from areastats.plans import model as m
from areastats.plans.rules import DEFAULT_RULES
from areastats.sources.tables import read_inputs


def _nulls_first(values):
    return tuple((v is not None, v) for v in values)


def _fold(text):
    return None if text is None else unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")


def attach_by_hand(population, schools):
    """Department list and section list, each in its own order, paired row by row."""
    prefix = DEFAULT_RULES.commune_prefix
    codes_by_name = {}
    for s in schools:
        if s.department_id is not None and s.department is not None:
            codes_by_name.setdefault(s.department, set()).add(s.department_id)
    listed = set()
    for p in population:
        name = p.department
        if name is not None and name.startswith(prefix.rstrip()):
            listed.update((code, name) for code in codes_by_name.get(name, ()))
        if not (name is not None and name.startswith(prefix)):
            listed.add((p.department_id, name))
    departments = sorted(listed, key=_nulls_first)
    sections = sorted(population, key=lambda p: _nulls_first((p.file, p.marker_row_no)))
    rows = []
    for i in range(max(len(departments), len(sections))):
        code, name = departments[i] if i < len(departments) else (None, None)
        sec = sections[i] if i < len(sections) else None
        sec_name = sec.department if sec else None
        agree = name is not None and sec_name is not None and _fold(name).lower() == _fold(sec_name).lower()
        rows.append((i, code, name, sec.department_id if sec else None, sec_name, sec.pop_total if sec else None, agree))
    return rows


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_attach_by_position_matches_plain_pairing(spark, request, folder):
    inputs = read_inputs(spark, request.getfixturevalue(folder))
    schools = m.build_schools(inputs.school_registry)
    population = m.build_population(inputs.census_cells, keep_marker_row=True).collect()
    expected = attach_by_hand(population, schools.collect())
    got = sorted(
        (r.ordinal, r.department_id, r.department, r.section_code, r.section_department, r.pop_total, r.names_agree)
        for r in census.attach_population_by_position(inputs.census_cells, schools).collect()
    )
    assert got == expected
