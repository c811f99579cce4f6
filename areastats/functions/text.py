"""Text column functions.

Every function here is a Spark expression evaluated in the JVM; none starts a
Python worker.  Spark SQL has no Unicode normalization function, so
``ascii_fold`` calls the ICU4J normalizer that ships with Spark through
``reflect``; the others are built-ins and stay inside whole-stage code
generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text between the last '@' and the first '.' after it, the dot being required.
_PROVIDER_PATTERN = r"@([^@.]*)\.[^@]*$"
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# ICU4J is a Spark dependency; its static decompose(text, compat) with compat=true is NFKD.
_NORMALIZER_CLASS = "com.ibm.icu.text.Normalizer"
_NON_ASCII_PATTERN = r"[^\x00-\x7F]"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_provider(email: ColumnOrName) -> Column:
    """Provider part of an e-mail address: after the last '@', up to the next '.'.

    NULL when the text is NULL, has no '@', has no '.' after its last '@', or
    the provider would be empty.  Case is kept and nothing is trimmed, so
    ``'a@alfa.example; b@beta.example'`` gives ``'beta'``.
    """
    extracted = F.regexp_extract(_col(email), _PROVIDER_PATTERN, 1)
    return F.nullif(extracted, F.lit(""))


def year_prefix(text: ColumnOrName) -> Column:
    """First four characters as a long when all four are ASCII digits, else NULL."""
    head = F.substring(_col(text), 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}\z"), head.cast("long"))


def integer_or_null(text: ColumnOrName) -> Column:
    """The text as a long when it is an integer (optional sign, digits), else NULL."""
    c = _col(text)
    return F.when(c.rlike(_INTEGER_PATTERN), c.try_cast("long"))


def ascii_fold(text: ColumnOrName) -> Column:
    """Canonical (compatibility) decomposition, then every non-ASCII character dropped.

    ``'Ñandú'`` gives ``'Nandu'``, ``'1º'`` gives ``'1o'`` and ``'Straße'`` gives
    ``'Strae'``.  NULL stays NULL.  The decomposition follows the Unicode
    version of the ICU4J release on the classpath.
    """
    c = _col(text)
    decomposed = F.reflect(F.lit(_NORMALIZER_CLASS), F.lit("decompose"), c, F.lit(True))
    return F.when(c.isNotNull(), F.regexp_replace(decomposed, _NON_ASCII_PATTERN, ""))


def match_key(text: ColumnOrName) -> Column:
    """The text as names and addresses are compared: ASCII-folded, lower case, no outer spaces.

    Text that is ASCII already skips the normalizer.
    """
    c = _col(text)
    return F.trim(F.lower(F.when(c.rlike(_NON_ASCII_PATTERN), ascii_fold(c)).otherwise(c)))


def differs_ignore_case(a: ColumnOrName, b: ColumnOrName) -> Column:
    """True when the lower-cased texts differ; NULL when either side is NULL."""
    return F.lower(_col(a)) != F.lower(_col(b))


def relabel(col: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace the listed values and pass every other value through."""
    if not mapping:
        return _col(col)
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, _col(col)), _col(col))
