"""Quality rules: counts within a document, and lines that too many documents of one host share.

Everything is built-in Spark functions.  Within a row, repeated word windows
are found by sorting the hashes of all windows next to their positions; only
rows that have a repeated hash pay for the sort.

Across documents, every distinct normalised line of a document becomes one
hash (of host and line).  Lines found in more than ``max_documents`` different
texts of a host, and in more than ``max_line_share`` of them, are common: menus,
notices, signatures.  They are removed, and a document that loses more than
``max_common_share`` of its characters is depleted and rejected.  Exact copies
of a text count once, so copying a document does not turn its own lines into
common ones.

Defined results: a NULL text has no words and fails the base rules; documents
with a NULL host share one host; repeated rows get equal results; added columns
replace columns of the same names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastats.session import stored

#: Space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Up to so many common lines are sent to every task; more are joined by host.
BROADCAST_LINES = 100_000

# Arrays that are used twice are bound to a lambda variable (a one-element array), so that they are built once.
_REPEATED_WORDS = """
get(transform(array(transform(
  arrays_zip(slice({w}, 1, greatest(size({w}) - 2, 0)), slice({w}, 2, greatest(size({w}) - 2, 0)),
             slice({w}, 3, greatest(size({w}) - 2, 0))),
  z -> xxhash64(z['0'], z['1'], z['2'])
)), hashes -> CASE WHEN size(hashes) = size(array_distinct(hashes)) THEN 0 ELSE
  get(transform(array(sort_array(transform(hashes, (h, i) -> struct(h AS h, i AS p)))), sorted ->
    size(array_distinct(flatten(transform(
      filter(arrays_zip(slice(sorted, 1, size(sorted) - 1), slice(sorted, 2, size(sorted) - 1)), z -> z['0'].h = z['1'].h),
      z -> array(z['0'].p, z['0'].p + 1, z['0'].p + 2, z['1'].p, z['1'].p + 1, z['1'].p + 2)
    ))))
  ), 0) END), 0)
"""


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _written_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: _without(line, BLANKS) != "")


def base_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long)."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), "")
    counted = documents.withColumns({"__words": words, "__lines": _written_lines(whole)})
    return counted.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(_without(whole, BLANKS)).cast("long"),
        "n_symbols": (F.length(whole) - F.length(_without(whole, SYMBOLS))).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "n_repeat_words": F.expr(_REPEATED_WORDS.format(w="__words")).cast("long"),
    }).drop("__words", "__lines")


def _normal(line: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(line, r"\s+", " ")))


def _lines(documents: DataFrame, text: str, host: str) -> DataFrame:
    """(host, text, line) hashes: every normalised line of every different text, once."""
    entries = F.transform(_written_lines(F.col(text)), lambda line: F.xxhash64(F.col(host), _normal(line)))
    return documents.select(
        F.xxhash64(host).alias("host"), F.xxhash64(host, text).alias("text"), F.explode(entries).alias("line")
    ).distinct()


def _common(lines: DataFrame, max_documents: int, max_line_share: float) -> DataFrame:
    """(host, line) of more texts than a host's limit: ``max_documents``, or on large hosts a share of its texts."""
    texts = lines.select("host", "text").distinct().groupBy("host").agg(
        F.greatest(F.lit(max_documents), F.count("*") * F.lit(max_line_share)).alias("limit")
    )
    return lines.groupBy("host", "line").agg(F.count("*").alias("texts")).join(texts, "host").where("texts > limit").select("host", "line")


def remove_common_lines(
    documents: DataFrame, text: str = "text", host: str = "source", max_documents: int = 20, max_line_share: float = 0.005
) -> DataFrame:
    """``documents`` without the lines that too many different texts of their host have.

    Blank lines stay, and so do NULL texts; a text of common lines alone becomes empty.
    A large host has few common lines, as each stands in a share of its texts.  They are
    sent to the documents, so texts are only shuffled when very many hosts have some.
    """
    common = stored(_common(stored(_lines(documents, text, host)), max_documents, max_line_share))
    by_host = common.groupBy(F.col("host").alias("__host")).agg(F.collect_set("line").alias("__common"))
    if common.count() <= BROADCAST_LINES:
        by_host = F.broadcast(by_host)
    rest = F.filter(
        F.split(F.col(text), "\n"),
        lambda line: (_without(line, BLANKS) == "") | ~F.array_contains(F.col("__common"), F.xxhash64(F.col(host), _normal(line))),
    )
    cut = documents.withColumn("__host", F.xxhash64(host)).join(by_host, "__host", "left")
    left = F.when(F.col("__common").isNull(), F.col(text)).otherwise(F.array_join(rest, "\n"))
    return cut.withColumn(text, left).select(*documents.columns)


def apply_quality_rules(
    documents: DataFrame,
    text: str = "text",
    host: str = "source",
    min_words: int = 50,
    max_repeat_share: float = 0.5,
    max_documents: int = 20,
    max_line_share: float = 0.005,
    max_common_share: float = 0.5,
) -> DataFrame:
    """``documents`` without their common lines, with the base counts, ``n_removed_lines``, ``base_failed``, ``depleted`` and ``kept``.

    The base counts are those of the whole text; depletion is judged from the
    text that is left.
    """
    counted = base_counts(documents, text).withColumn("__lines", F.size(_written_lines(F.coalesce(text, F.lit("")))))
    cut = remove_common_lines(counted, text, host, max_documents, max_line_share)
    left = F.coalesce(text, F.lit(""))
    base_failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.col("n_words") * F.lit(max_repeat_share))
    return (
        cut.withColumns({
            "n_removed_lines": (F.col("__lines") - F.size(_written_lines(left))).cast("long"),
            "base_failed": base_failed,
            "depleted": F.length(_without(left, BLANKS)) < F.col("word_chars") * F.lit(1 - max_common_share),
        })
        .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
        .drop("__lines")
    )
