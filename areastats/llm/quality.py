"""Quality classifier: boosted trees over statistics of a whole document.

A document is reduced to counts and ratios of its words, symbols and lines.
The trees learn from labelled documents; they never see language, source or
id.  Statistics cover the whole text, whatever its length.

Defined results: a NULL text is scored as an empty one; both get the score the
trees give a text with no words.  Repeated rows get equal scores.  Without
usable labels every score is the base rate 0.5.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from areastats.llm.boosting import Trees, fit_trees

SYMBOLS = "#*$%&|<>~^_=+\\{}[]"

STATISTICS = (
    "log_words", "mean_word_length", "long_words", "symbols_per_word", "pipes_per_word", "bangs_per_word",
    "upper_words", "digits_per_char", "distinct_words", "top_word_share", "repeated_next_word",
    "repeated_lines", "words_per_line", "sentence_ends_per_word", "short_words", "worst_line_symbols",
    "worst_line_upper", "worst_line_repeats",
)


def document_statistics(text: str | None) -> list[float]:
    """The values named in ``STATISTICS`` for one whole text."""
    text = text or ""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * len(STATISTICS)
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    symbols = sum(map(text.count, SYMBOLS))
    lengths = list(map(len, words))
    worst_symbols = worst_upper = worst_repeats = 0.0
    for line in lines:
        in_line = line.split()
        size = len(in_line)
        if size >= 5:
            worst_symbols = max(worst_symbols, sum(map(line.count, "#*$%&|")) / size)
            worst_upper = max(worst_upper, sum(map(str.isupper, in_line)) / size)
            worst_repeats = max(worst_repeats, 1 - len(set(in_line)) / size)
    return [
        float(np.log1p(n)),
        sum(lengths) / n,
        sum(length > 12 for length in lengths) / n,
        symbols / n,
        text.count("|") / n,
        text.count("!") / n,
        sum(map(str.isupper, words)) / n,
        sum(map(text.count, "0123456789")) / len(text),
        len(counts) / n,
        counts.most_common(1)[0][1] / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
        n / len(lines),
        sum(map(text.count, ".!?")) / n,
        sum(length <= 3 for length in lengths) / n,
        worst_symbols,
        worst_upper,
        worst_repeats,
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def _statistics(texts: pd.Series) -> pd.Series:
    return texts.map(document_statistics)


def fit_quality(examples: DataFrame, text: str = "text", label: str = "quality", max_rows: int = 20_000) -> Trees:
    """Fit the trees on labelled documents.

    ``examples`` must hold at most about ``max_rows`` labelled rows; further
    rows are cut by the order of a hash of the text, so the choice does not
    depend on partitioning.  Only their statistics reach the driver.  Rows
    whose label is not 0 or 1 are left out.
    """
    rows = (
        examples.where(F.col(label).isin(0, 1))
        .select(F.col(label).cast("int").alias("label"), _statistics(F.col(text)).alias("x"), F.xxhash64(text).alias("h"))
        .orderBy("h", "label")
        .limit(max_rows)
        .collect()
    )
    x = np.array([r.x for r in rows], dtype=float).reshape(len(rows), len(STATISTICS))
    return fit_trees(x, np.array([r.label for r in rows], dtype=float))


def score_quality(documents: DataFrame, model: Trees, text: str = "text", score: str = "score") -> DataFrame:
    """``documents`` with ``score``: the probability, 0 to 1, that label 1 (good) fits the whole text."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype=float)
        return pd.Series(model.scores(np.array(texts.map(document_statistics).tolist(), dtype=float)))

    return documents.withColumn(score, scores(F.col(text)))
