"""Area-code and numeric column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trailing_code(text: ColumnOrName, width: int = 5) -> Column:
    """The last ``width`` characters as a long (leading zeros dropped); NULL if not digits."""
    tail = F.right(_col(text), F.lit(width))
    return F.when(tail.rlike(rf"^[0-9]{{{width}}}\z"), tail.cast("long"))


def parent_code(code: ColumnOrName, digits: int = 3) -> Column:
    """Drop the last ``digits`` digits of a code: department 94014 lies in province 94."""
    exact = _col(code).cast("decimal(20,0)") / F.lit(10**digits).cast("decimal(20,0)")
    return F.floor(exact).cast("long")


def rate_per(count: ColumnOrName, base: ColumnOrName, per: int = 1000) -> Column:
    """``per * count / base`` as a double; NULL when the base is NULL or 0."""
    return F.try_divide(_col(count).cast("double") * F.lit(float(per)), _col(base).cast("double"))
