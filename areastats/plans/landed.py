"""The three registry inputs, put together from landed files instead of given tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastats.operators.ids import assign_row_id
from areastats.plans.model import census_sections
from areastats.plans.rules import DEFAULT_RULES, Rules
from areastats.sources.tables import CENSUS_CELLS, LIBRARY_REGISTRY, SCHOOL_REGISTRY


def _conform(df: DataFrame, schema) -> DataFrame:
    """The columns of ``schema``, NULL where ``df`` has none."""
    return df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema
    ])


def library_registry(records: DataFrame) -> DataFrame:
    """Parsed library records numbered from 0 by path, then position in the file."""
    return _conform(assign_row_id(records, ["path", "record_no"], id_col="row_no"), LIBRARY_REGISTRY)


def school_registry(records: DataFrame) -> DataFrame:
    """School records of all workbooks; what the workbooks lack is NULL."""
    return _conform(records, SCHOOL_REGISTRY)


def latest_census_cells(cells: DataFrame, files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Census cells of each department's latest workbook only, with the workbook's path as ``file``.

    ``cells`` are (file, row_no, label, value) with paths as files; ``files``
    are (path, modification_time).  Of equally late workbooks the one with the
    greatest path counts.
    """
    sections = census_sections(cells, rules)
    latest = (
        sections.select("file", "section_code").distinct()
        .join(files.select(F.col("path").alias("file"), "modification_time"), "file")
        .groupBy("section_code")
        .agg(F.max(F.struct("modification_time", "file")).alias("latest"))
        .select("section_code", F.col("latest.file").alias("file"))
    )
    return _conform(sections.join(latest, ["section_code", "file"], "left_semi"), CENSUS_CELLS)
