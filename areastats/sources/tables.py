"""Declared schemas of the raw inputs and a reader for them.

The registries and the census arrive as Parquet tables (one folder or file per
table).  Reading them with a declared schema keeps types stable and lets the
scan prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHOOL_REGISTRY = T.StructType(
    [
        T.StructField("school_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("department_id", T.LongType()),
        T.StructField("department", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("regular", T.IntegerType()),
        T.StructField("special", T.IntegerType()),
        T.StructField("adult", T.IntegerType()),
        T.StructField("has_kindergarten", T.IntegerType()),
        T.StructField("has_primary", T.IntegerType()),
        T.StructField("has_secondary", T.IntegerType()),
        T.StructField("has_technical", T.IntegerType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

LIBRARY_REGISTRY = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("province_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("department_id", T.LongType()),
        T.StructField("department", T.StringType()),
        T.StructField("locality", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("web", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("founded", T.StringType()),
        T.StructField("subsidy", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

CENSUS_CELLS = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

RAW_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SCHEMAS = {
    "school_registry": SCHOOL_REGISTRY,
    "library_registry": LIBRARY_REGISTRY,
    "census_cells": CENSUS_CELLS,
    "raw_files": RAW_FILES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Inputs:
    """The three registry inputs of the cleaning pipeline."""

    school_registry: DataFrame
    library_registry: DataFrame
    census_cells: DataFrame


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(
        school_registry=read_table(spark, data_dir, "school_registry"),
        library_registry=read_table(spark, data_dir, "library_registry"),
        census_cells=read_table(spark, data_dir, "census_cells"),
    )
