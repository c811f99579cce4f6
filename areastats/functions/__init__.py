"""Column expressions used by the cleaning pipeline and the reports."""

from areastats.functions.codes import parent_code, rate_per, trailing_code
from areastats.functions.text import (
    ascii_fold,
    differs_ignore_case,
    email_provider,
    integer_or_null,
    relabel,
    year_prefix,
)

__all__ = [
    "ascii_fold",
    "differs_ignore_case",
    "email_provider",
    "integer_or_null",
    "parent_code",
    "rate_per",
    "relabel",
    "trailing_code",
    "year_prefix",
]
