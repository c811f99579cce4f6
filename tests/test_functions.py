"""Column functions on hand-made values, odd ones included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from areastats.functions import (
    ascii_fold,
    differs_ignore_case,
    email_provider,
    integer_or_null,
    parent_code,
    rate_per,
    relabel,
    trailing_code,
    year_prefix,
)


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def apply(spark, fn, values, type_="string"):
    df = one_column(spark, values, type_)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_email_provider(spark):
    values = [
        "first.last@Alfa.co.example",
        "a@alfa.example; b@beta.example",
        "a@alfa",
        "a@.example",
        "",
        "www.alfa.example",
        None,
        "  X@Correo.com  ",
        "None",
        "a@b@c.d",
    ]
    assert apply(spark, email_provider, values) == ["Alfa", "beta", None, None, None, None, None, "Correo", None, "c"]


def test_year_prefix(spark):
    values = ["1950-01-01", "1950", "s/f", "19xx", "", None, "2001-05-05T00:00:00", " 1950", "１９５０"]
    assert apply(spark, year_prefix, values) == [1950, 1950, None, None, None, None, 2001, None, None]


def test_trailing_and_parent_code(spark):
    assert apply(spark, trailing_code, ["AREA # 02007", "AREA #94015", "AREA # 00000", "AREA", None]) == [
        2007, 94015, 0, None, None
    ]
    assert apply(spark, parent_code, [2007, 94014, 999, None], "bigint") == [2, 94, 0, None]


def test_ascii_fold(spark):
    values = ["Ñorquín", "1º de Mayo", "Straße", "Río Grande", None, "plain", "Ｆｕｌｌ", ""]
    assert apply(spark, ascii_fold, values) == ["Norquin", "1o de Mayo", "Strae", "Rio Grande", None, "plain", "Full", ""]


def test_fold_is_idempotent(spark):
    values = ["Ñandú", "Coronel Güemes", "ß", "ªº"]
    df = one_column(spark, values).select(ascii_fold("v").alias("once"))
    twice = df.select("once", ascii_fold("once").alias("twice")).collect()
    assert all(r.once == r.twice for r in twice)


def test_integer_or_null(spark):
    assert apply(spark, integer_or_null, ["12", "+3", "-4", "1.0", " 5", "", None, "99999999999999999999"]) == [
        12, 3, -4, None, None, None, None, None
    ]


def test_rate_and_compare_and_relabel(spark):
    df = spark.createDataFrame([(1, 0), (3, 1000), (None, 5), (2, None)], "c long, b long")
    assert [r[0] for r in df.select(rate_per("c", "b")).collect()] == [None, 3.0, None, None]
    pairs = spark.createDataFrame([("Colón", "colón"), ("Colón", "Colon"), (None, "x"), ("CABA ", "caba")], "a string, b string")
    assert [r[0] for r in pairs.select(differs_ignore_case("a", "b")).collect()] == [False, True, None, True]
    labels = {"Tierra del Fuego": "TDF"}
    assert apply(spark, lambda c: relabel(c, labels), ["Tierra del Fuego", "Otra", None]) == ["TDF", "Otra", None]


@pytest.mark.parametrize("empty", [[]])
def test_functions_on_empty_input(spark, empty):
    assert apply(spark, email_provider, empty) == []
