"""The analysis from landed files equals the reference SQL over the same rows as tables."""

from __future__ import annotations

import tempfile
from datetime import datetime

from areastats import queries
from areastats.plans.landed import latest_census_cells


def test_latest_workbook_counts(spark):
    def section(file, code, people):
        return [(file, f"AREA # {code}", "x"), (file, None, None), (file, "Edad", "Casos"), (file, "3", people), (file, "Total", people)]

    rows = section("/a", "06007", "1") + section("/a", "06014", "2") + section("/b", "06007", "3") + section("/c", "06007", "4")
    cells = spark.createDataFrame([(f, i, a, b) for i, (f, a, b) in enumerate(rows)], "file string, row_no long, label string, value string")
    old, new = datetime(2020, 1, 1), datetime(2021, 1, 1)
    files = spark.createDataFrame([("/a", old), ("/b", new), ("/c", new)], "path string, modification_time timestamp")
    kept = latest_census_cells(cells, files).where("label = 'Total'").collect()
    assert sorted((r.file, r.value) for r in kept) == [("/a", "2"), ("/c", "4")]
