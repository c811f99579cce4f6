"""Links found by comparing names and addresses, on small made-up registries."""

from __future__ import annotations

from areastats.plans.matching import libraries_in_schools, recover_department_codes


def test_libraries_pair_with_schools_at_their_address(spark):
    libraries = spark.createDataFrame(
        [(1, 6007, "BV. ORONO  12 "), (2, 2000, "Sur 5"), (3, 6007, "  "), (4, None, "Sur 5"), (5, 6014, "Bv. Oroño 12")],
        "row_no long, department_id long, address string",
    )
    schools = spark.createDataFrame(
        [(10, 6007, "Bv. Oroño 12"), (10, 6007, "Bv. Oroño 12"), (11, 2203, "sur 5"), (12, 6007, ""), (13, None, "Sur 5")],
        "school_id long, department_id long, address string",
    )
    assert sorted(map(tuple, libraries_in_schools(libraries, schools).collect())) == [(1, 10), (2, 11)]


def test_codes_are_recovered_from_names(spark):
    libraries = spark.createDataFrame(
        [(1, 6, "Sur", 6007, "Azul"), (2, 6, "SÚR ", None, " ñandu"), (3, 6, "Sur", 999, "Doble"), (4, 10, "Norte", None, "Azul")],
        "row_no long, province_id long, province string, department_id long, department string",
    )
    schools = spark.createDataFrame(
        [(9, "sur", None, "AZUL"), (9, "sur", None, "AZUL"), (8, None, None, None)],
        "school_id long, province string, department_id long, department string",
    )
    departments = spark.createDataFrame(
        [(6007, "Azul", 6), (6014, "Nandu", 6), (6021, "Doble", 6), (6028, "doble", 6)],
        "department_id long, department string, province_id long",
    )
    rows = recover_department_codes(libraries, schools, departments).collect()
    assert sorted((r.source, r.record_id, r.candidates, r.status, r.department_id) for r in rows) == [
        ("library", 2, 1, "matched", 6014),
        ("library", 3, 2, "ambiguous", None),
        ("library", 4, 0, "unmatched", None),
        ("school", 8, 0, "unmatched", None),
        ("school", 9, 1, "matched", 6007),
    ]


def test_recovered_codes_reach_every_row_without_moving_the_registry(spark):
    from areastats.operators.relational import broadcast_if_bounded
    from areastats.plans.matching import codes_by_name, with_recovered_codes
    from areastats.session import stored

    libraries = spark.createDataFrame(
        [(1, 6, "Sur", 6007, "Azul")], "row_no long, province_id long, province string, department_id long, department string"
    )
    # Repeated rows, known codes, an unknown one, and missing ids and names.
    rows = [
        (9, "sur", None, "AZUL"), (9, "sur", None, "AZUL"), (None, "Sur", 999, "azul"), (7, "Sur", 6014, "azul"),
        (6, "Sur", 999, None), (None, None, None, None), (5, "Sur", None, "Lejos"),
    ]
    schools = spark.createDataFrame(rows, "school_id long, province string, department_id long, department string")
    departments = spark.createDataFrame(
        [(6007, "Azul", 6), (6014, "Nandu", 6)], "department_id long, department string, province_id long"
    )
    codes = stored(codes_by_name(stored(recover_department_codes(libraries, schools, departments))))
    assert codes.count() == 2
    repaired = with_recovered_codes(schools, broadcast_if_bounded(codes, 10))
    found = {(r.school_id, r.province, r.old_department_id, r.department): r.department_id for r in repaired.collect()}
    assert repaired.count() == len(rows) and set(found) == set(rows)
    assert all(code == (6007 if row in (rows[0], rows[2]) else row[2]) for row, code in found.items())
    # All columns of the registry would go through the shuffle of a join by record.
    plan = repaired._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_contacts_link_rows_in_groups(spark):
    from areastats.plans.matching import libraries_sharing_contacts

    # Made-up contacts: a chain over an address, a phone and a web site, and texts that link nothing.
    rows = [
        (1, "A@x.example; b@x.example", None, None), (2, "c@x.example,a@X.example", "(011) 4-555", " "), (3, None, "0114555", "WWW.Bib.example "),
        (4, "none", "12345", "www.bib.example"), (5, "none", "12345", ""), (6, "d@x.example", None, None), (7, "d@x.example d@x.example", "", None),
        (8, "e@x.example", None, None),
    ]
    found = libraries_sharing_contacts(spark.createDataFrame(rows, "row_no long, email string, phone string, web string"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4), (6, 6, 2), (7, 6, 2)]


def test_nearest_names_equal_comparing_all(spark):
    import random

    from areastats.plans.matching import nearest_names

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    pick = random.Random(8)
    word = lambda: "".join(pick.choices("abc", k=pick.randint(0, 9)))
    known = {i: word() for i in range(60)}
    asked = {(pick.randrange(60), word()) for _ in range(150)} | {(3, "a" * 5000), (4, ""), (5, known[5])}
    names = [(i, name, edits(name, known[i])) for i, name in asked]
    found = nearest_names(
        spark.createDataFrame(names, "own_id long, name string, own_distance long"),
        spark.createDataFrame(list(known.items()), "known_id long, known_name string"),
    ).collect()
    expected = {(i, name): min((edits(name, k), j != i, j) for j, k in known.items()) for i, name in asked}
    assert {(r.own_id, r.name): (r.distance, r.known_id != r.own_id, r.known_id) for r in found} == expected
