"""Sectioned reports: tag rows with the marker above them and find section footers.

A printed report is a sequence of sections, each opened by a marker row.  Rows
are numbered within a partition (one file), and a row belongs to the nearest
marker at or above it.

To keep one very long file from landing in a single task, rows are grouped in
fixed-width ``row_no`` buckets.  A window over each bucket finds the marker
above a row within the bucket; rows above the bucket's first marker take the
last marker of the earlier buckets, which comes from a small table with one
row per bucket.  Because ``row_no`` is unique within a file, a bucket never
holds more than ``bucket_width`` rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_BUCKET_WIDTH = 1 << 20
_B = "__sec_bucket"
_LOCAL = "__sec_local"
_CARRY = "__sec_carry"
_LAST = "__sec_last"
MARKER_ROW = "marker_row_no"


def _q(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def assign_sections(
    df: DataFrame,
    is_marker: Column,
    payload: Mapping[str, Column],
    partition_by: Sequence[str] = ("file",),
    order_by: str = "row_no",
    offset_col: str = "offset",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    track: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Give each row the payload of the nearest marker at or above it.

    Adds ``marker_row_no`` (the marker's ``order_by`` value), one column per
    ``payload`` entry (evaluated on the marker row) and ``offset_col``, the
    distance from the marker (0 on the marker itself).  For each ``track``
    entry it also adds a column with the ``order_by`` value of the latest
    earlier row of the partition for which that condition holds (NULL if
    none).  Rows above the first marker of their partition are dropped.

    One window pass over (partition, bucket) does all of it; earlier buckets
    contribute through a table with one row per bucket.
    """
    parts = list(partition_by)
    names = list(payload)
    track = dict(track or {})
    order = _q(order_by)
    keys = ", ".join(_q(p) for p in [*parts, _B])
    part_keys = ", ".join(_q(p) for p in parts)
    marker = F.struct(F.col(order_by).alias(MARKER_ROW), *[payload[n].alias(n) for n in names])
    base = df.select(
        "*",
        F.expr(f"CAST(floor({order} / {int(bucket_width)}) AS BIGINT)").alias(_B),
        F.when(is_marker, marker).alias("__sec_marker"),
        *[F.when(F.coalesce(cond, F.lit(False)), F.col(order_by)).alias("__hit_" + name) for name, cond in track.items()],
    )
    in_bucket = f"PARTITION BY {keys} ORDER BY {order}"
    tagged = base.selectExpr(
        "*",
        f"last(__sec_marker, true) OVER ({in_bucket} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {_LOCAL}",
        *[
            f"max(`__hit_{n}`) OVER ({in_bucket} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS `__local_{n}`"
            for n in track
        ],
    )

    # One row per bucket: its last marker and latest tracked rows, then the same over all earlier buckets.
    per_bucket = base.groupBy(*parts, _B).agg(
        F.expr(f"max(__sec_marker) AS {_LAST}"), *[F.expr(f"max(`__hit_{n}`) AS `__last_{n}`") for n in track]
    )
    earlier = f"PARTITION BY {part_keys} ORDER BY {_B} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    carry = per_bucket.selectExpr(
        *[_q(p) for p in parts],
        _B,
        f"last({_LAST}, true) OVER ({earlier}) AS {_CARRY}",
        *[f"max(`__last_{n}`) OVER ({earlier}) AS `__carry_{n}`" for n in track],
    )

    section = f"coalesce({_LOCAL}, {_CARRY})"
    return (
        tagged.join(carry, [*parts, _B], "left")
        .where(F.expr(f"{section} IS NOT NULL"))
        .selectExpr(
            *[_q(c) for c in df.columns],
            f"{section}.{MARKER_ROW} AS {MARKER_ROW}",
            *[f"{section}.{_q(n)} AS {_q(n)}" for n in names],
            f"{order} - {section}.{MARKER_ROW} AS {_q(offset_col)}",
            *[f"coalesce(`__local_{n}`, `__carry_{n}`) AS {_q(n)}" for n in track],
        )
    )


def section_part(
    offset_col: str,
    footer_like: str,
    previous_footer_like: str,
    first_detail_offset: int = 3,
) -> Column:
    """Where a section-tagged row stands: 'head', 'detail', 'footer' or 'after'.

    The footer is the first row at offset ``first_detail_offset`` or more
    whose ``footer_like`` SQL condition holds; ``previous_footer_like`` is
    the tracked order value of the latest earlier row for which it holds.
    Rows at or past the first detail offset and before the footer are
    details; rows after the footer belong to no part of the section's body.
    """
    first = int(first_detail_offset)
    before_footer = f"({_q(previous_footer_like)} IS NULL OR {_q(previous_footer_like)} < {MARKER_ROW} + {first})"
    return F.expr(
        f"CASE WHEN {_q(offset_col)} < {first} THEN 'head' "
        f"WHEN {before_footer} AND coalesce({footer_like}, false) THEN 'footer' "
        f"WHEN {before_footer} THEN 'detail' ELSE 'after' END"
    )
