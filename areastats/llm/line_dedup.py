"""Repeated passages: windows of three units that occurred before are removed.

A unit is a line, or a part of one: lines break after sentences, and at commas,
semicolons and colons before a longer clause, so that a passage is found inside
lines that differ elsewhere.  Where a line breaks depends only on the few words
around, and very short sentences stay with the one before.

Every three consecutive units with text are hashed together, and a text of fewer
units as a whole.  Of all places where a window occurs, in any document, the
first by (id, unit) stays; units covered by a later occurrence go, overlapping
windows merging into one cut.  Only built-in Spark functions run, and only hashes
and positions are shuffled; a passage shared by very many documents is counted in
partial aggregates and joined as one row.

Units compare in lower case with runs of white space as one space.  Blank lines
do not count, and go with the lines around them.

Defined results: a text of one or two units goes only if an earlier text is the
same as a whole; NULL texts and rows with a NULL id never change; rows with equal
ids count as one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Between a sentence and three words of the next, or a comma and the like and five words without another (as an SQL literal).
_BREAK = r"(?=\\s)(?:(?<=[.!?])(?=(?:\\s++[^\\s.!?]++){3})|(?<=[,;:])(?=(?:\\s++[^\\s.!?,;:]++){5}))"


def _units(text: str) -> str:
    """SQL for all units of a text, with their line and their place in it."""
    return f"""
    flatten(transform(split({text}, '\\n'), (whole, line) ->
      transform(split(whole, '{_BREAK}'), (part, place) -> struct(line AS line, place AS place, part AS part))))
    """


def _windows(text: str) -> str:
    """SQL for the hash, first and last unit of every window; ``get`` gives NULL past the end, which hashes leave out."""
    # Most texts have single spaces only, and finding that out is much cheaper than replacing them.
    odd = " OR ".join(f"contains({text}, '{blanks}')" for blanks in ("  ", "\\t", "\\u000B", "\\u000C", "\\r"))
    normal = f"lower(IF({odd}, regexp_replace({text}, '[ \\\\t\\\\x0B\\\\f\\\\r]+', ' '), {text}))"
    return f"""
    get(transform(array(filter(
      transform({_units(normal)}, (unit, i) -> struct(i AS i, trim(unit.part) AS part)),
      unit -> unit.part != ''
    )), kept -> transform(sequence(0, greatest(size(kept) - 3, 0)), k -> struct(
      xxhash64(get(kept, k).part, get(kept, k + 1).part, get(kept, k + 2).part) AS hash,
      get(kept, k).i AS first, get(kept, least(k + 2, size(kept) - 1)).i AS last
    ))), 0)
    """


def _remaining(text: str) -> str:
    """SQL for the text without the units in ``__cuts``, and the number of lines that lost any."""
    return f"""
    get(transform(array(struct(
      {_units(text)} AS units, flatten(transform(__cuts, cut -> sequence(cut.first, cut.last))) AS gone
    )), whole -> struct(
      get(transform(
        array(transform(array_except(sequence(0, size(whole.units) - 1), whole.gone), i -> get(whole.units, i))),
        kept -> array_join(transform(kept, (unit, k) -> CASE
          WHEN get(kept, k - 1).line = unit.line THEN unit.part
          ELSE concat(IF(k = 0, '', '\\n'), IF(unit.place = 0, unit.part, regexp_replace(unit.part, '^\\\\s+', '')))
        END), '')
      ), 0) AS text,
      size(array_distinct(transform(whole.gone, i -> get(whole.units, i).line))) AS n_lines
    )), 0)
    """


def repeated_windows(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, first, last): ranges of units, from 0 and inclusive, that repeat an earlier window."""
    windows = documents.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.inline(F.expr(_windows(f"`{text}`")))
    ).where("first IS NOT NULL")
    place = F.struct("doc_id", "first")
    repeated = (
        windows.groupBy("hash")
        .agg(F.min(place).alias("kept"), F.max(place).alias("latest"))
        .where("kept != latest")
        .select("hash", "kept")
    )
    return windows.join(repeated, "hash").where(place != F.col("kept")).select("doc_id", "first", "last")


def remove_repeated_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with later occurrences cut from ``text``, and ``n_removed_lines``: lines cut wholly or in part.

    A document that repeats earlier passages from start to end is left with an
    empty text.
    """
    cuts = (
        repeated_windows(documents, doc_id, text)
        .groupBy(F.col("doc_id").alias("__cut_id"))
        .agg(F.collect_set(F.struct("first", "last")).alias("__cuts"))
    )
    joined = documents.join(cuts, documents[doc_id] == cuts["__cut_id"], "left")
    cut = joined.withColumn("__rest", F.when(F.col("__cuts").isNotNull(), F.expr(_remaining(f"`{text}`"))))
    return cut.withColumns({
        text: F.when(F.col("__rest").isNull(), F.col(text)).otherwise(F.col("__rest.text")),
        "n_removed_lines": F.coalesce("__rest.n_lines", F.lit(0)),
    }).drop("__cut_id", "__cuts", "__rest")
