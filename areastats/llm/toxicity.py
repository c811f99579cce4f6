"""Toxic spans from a two-state linear-chain conditional random field.

Every line of a text is a chain of words tagged clean or toxic.  A word's
emission weight is the sum of the weights of its features (the word and its
first letters, so inflected and disguised forms of a stem are recognised);
transition weights tie neighbours.  Forward-backward gives each word's
marginal probability of being toxic; runs of words above one half are the
offending spans.  A document's marginals aggregate to their highest value,
their sum and their density, and a few boosted trees turn these into its score:
a stray word that merely looks toxic weighs less than several.

Training needs labelled words.  Where only whole documents are labelled,
``mark_toxic_words`` finds the word features that toxic documents have and
clean ones lack, and tags words with such a feature inside toxic documents.

Defined results: a NULL or empty text has no spans and the lowest score;
repeated rows get equal results; without labelled toxic documents every score is
close to 0.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from areastats.llm.boosting import Trees, fit_trees

PUNCTUATION = "\"'.,;:!?()[]{}<>|*#$%&-_/\\"
PREFIXES = (3, 4, 5, 6, 7)
#: Features that say less than this are dropped, so that most words need no look-up of their features.
LEAST_WEIGHT = 0.5
#: Chains of more words are scanned by combining steps instead of one word after another.
LONG_CHAIN = 1_000
#: For training, longer lines are cut into pieces of so many words, and their words to so many characters.
LONG_LINE = 3_000
PIECE_WORDS, WORD_CHARACTERS = 400, 100
SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))


def word_features(word: str) -> list[str]:
    """The word without surrounding punctuation, and its first letters."""
    bare = word.strip(PUNCTUATION)
    return ["=" + bare, *[bare[:k] for k in PREFIXES if len(bare) >= k]] if bare else []


@dataclass(frozen=True)
class ToxicityModel:
    """Feature weights in favour of the toxic tag, the bias, log transition weights [from, to], and the score's trees."""

    weights: dict[str, float]
    bias: float
    transitions: np.ndarray
    trees: Trees | None = None


_HARMLESS = ToxicityModel({}, -30.0, np.zeros((2, 2)))


def _products(steps: np.ndarray) -> np.ndarray:
    """For each 2 x 2 matrix its product with all before it, up to a factor, in a logarithmic number of rounds.

    ``steps`` has the four elements of the matrices as rows.
    """
    distance = 1
    while distance < steps.shape[1]:
        (a, b, c, d), (p, q, r, s) = steps[:, distance:], steps[:, :-distance]
        joined = np.stack([a * p + b * r, a * q + b * s, c * p + d * r, c * q + d * s])
        steps = np.concatenate([steps[:, :distance], joined / joined.sum(axis=0)], axis=1)
        distance *= 2
    return steps


def _long_chain(odds: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The forward and backward shares of the toxic tag over one chain."""
    later, same = odds[1:], np.ones(len(odds) - 1)
    a, b, c, d = _products(np.stack([later * step[1, 1], later * step[0, 1], same * step[1, 0], same * step[0, 0]]))
    toxic, clean = np.append(odds[0], a * odds[0] + b), np.append(1.0, c * odds[0] + d)
    later = later[::-1]
    a, b, c, d = _products(np.stack([later * step[1, 1], same * step[1, 0], later * step[0, 1], same * step[0, 0]]))
    toxic_after, clean_after = np.append((a + b)[::-1], 1.0), np.append((c + d)[::-1], 1.0)
    return toxic / (toxic + clean), toxic_after / (toxic_after + clean_after)


def marginals(emission: np.ndarray, lengths: np.ndarray, transitions: np.ndarray):
    """Forward-backward over many chains at once.

    ``emission`` holds the chains' weights for the toxic tag one after another,
    ``lengths`` their sizes.  Returns every word's probability of the toxic tag
    and, for all but the first word of a chain, of (toxic, toxic) and
    (clean, toxic) with the word before it (0 for first words).
    """
    all_starts = np.cumsum(lengths) - lengths
    short = np.flatnonzero(lengths <= LONG_CHAIN)
    order = short[np.argsort(-lengths[short], kind="stable")]
    starts, sizes = all_starts[order], lengths[order]
    odds = np.exp(np.clip(emission, -30, 30))
    step = np.exp(transitions)
    forward = np.empty(len(emission))
    backward = np.full(len(emission), 0.5)
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")
    for t in range(longest):
        at = starts[: active[t]] + t
        if t:
            p = forward[at - 1]
            toxic, clean = (1 - p) * step[0, 1] + p * step[1, 1], (1 - p) * step[0, 0] + p * step[1, 0]
        else:
            toxic, clean = 1.0, 1.0
        toxic = toxic * odds[at]
        forward[at] = toxic / (toxic + clean)
    for t in range(longest - 2, -1, -1):
        at = starts[: active[t + 1]] + t
        after, weight = backward[at + 1], odds[at + 1]
        toxic = step[1, 1] * weight * after + step[1, 0] * (1 - after)
        clean = step[0, 1] * weight * after + step[0, 0] * (1 - after)
        backward[at] = toxic / (toxic + clean)
    for chain in np.flatnonzero(lengths > LONG_CHAIN):
        at = slice(all_starts[chain], all_starts[chain] + lengths[chain])
        forward[at], backward[at] = _long_chain(odds[at], step)
    joint = forward * backward
    tagged = joint / (joint + (1 - forward) * (1 - backward))
    both, entered = np.zeros(len(emission)), np.zeros(len(emission))
    inner = np.ones(len(emission), dtype=bool)
    inner[all_starts] = False
    at = np.flatnonzero(inner)
    before, after, weight = forward[at - 1], backward[at], odds[at]
    tt, ct = before * step[1, 1] * weight * after, (1 - before) * step[0, 1] * weight * after
    rest = (before * step[1, 0] + (1 - before) * step[0, 0]) * (1 - after)
    both[at], entered[at] = tt / (tt + ct + rest), ct / (tt + ct + rest)
    return tagged, both, entered


def fit_crf(lines: Iterable[tuple[list[str], list[int]]], rounds: int = 40, penalty: float = 1e-3) -> ToxicityModel:
    """Fit by gradient ascent on the likelihood of the tags (1: toxic) of the given lines of words."""
    lines = [(words, tags) for words, tags in lines if words]
    if not any(any(tags) for _, tags in lines):
        return _HARMLESS
    lengths = np.array([len(words) for words, _ in lines])
    tags = np.concatenate([tags for _, tags in lines]).astype(float)
    known: dict[str, int] = {}
    owner, feature = [], []
    for i, word in enumerate(w for words, _ in lines for w in words):
        for name in word_features(word):
            owner.append(i)
            feature.append(known.setdefault(name, len(known)))
    owner, feature = np.array(owner, dtype=np.int64), np.array(feature, dtype=np.int64)
    inner = np.ones(len(tags), dtype=bool)
    inner[np.cumsum(lengths) - lengths] = False
    at = np.flatnonzero(inner)
    seen = np.array([
        [((1 - tags[at - 1]) * (1 - tags[at])).sum(), ((1 - tags[at - 1]) * tags[at]).sum()],
        [(tags[at - 1] * (1 - tags[at])).sum(), (tags[at - 1] * tags[at]).sum()],
    ])
    # Adagrad steps: rare features learn as fast as common ones.
    theta = np.zeros(len(known) + 5)
    theta[len(known)] = -3.0
    squares = np.full(len(theta), 1e-6)
    for _ in range(rounds):
        weights, bias, transitions = theta[:-5], theta[-5], theta[-4:].reshape(2, 2)
        emission = bias + np.bincount(owner, weights[feature], len(tags))
        tagged, both, entered = marginals(emission, lengths, transitions)
        left = tagged[at - 1] - both[at]
        expected = np.array([[len(at) - left.sum() - both.sum() - entered.sum(), entered.sum()], [left.sum(), both.sum()]])
        error = tags - tagged
        gradient = np.concatenate([
            np.bincount(feature, error[owner], len(known)), [error.sum()], (seen - expected).ravel(),
        ]) - penalty * len(tags) / 1000 * theta
        squares += gradient**2
        theta += 0.5 * gradient / np.sqrt(squares)
    weights = {name: float(theta[i]) for name, i in known.items() if abs(theta[i]) >= LEAST_WEIGHT}
    return ToxicityModel(weights, float(theta[-5]), theta[-4:].reshape(2, 2))


def mark_toxic_words(
    examples: DataFrame, text: str = "text", label: str = "toxic", min_documents: int = 4, max_features: int = 5_000
) -> set[str]:
    """Word features found in at least ``min_documents`` toxic documents and rarely in clean ones.

    Counts cover every labelled row of ``examples``; the strongest ``max_features`` are kept.
    """
    words = F.array_distinct(F.split(F.lower(F.regexp_replace(text, r"[^\p{L}\s]", " ")), r"\s+"))
    found = examples.where(F.col(label).isin(0, 1)).select(
        F.col(label).cast("int").alias("toxic"), F.explode(F.array_distinct(F.flatten(F.transform(
            words, lambda w: F.array(F.concat(F.lit("="), w), *[F.substring(w, 1, k) for k in PREFIXES])
        )))).alias("feature"),
    )
    total = examples.where(F.col(label).isin(0, 1)).agg(
        F.sum(F.col(label)).alias("toxic"), F.sum(1 - F.col(label)).alias("clean")
    ).first()
    if not total.toxic:
        return set()
    clean = max(total.clean or 0, 1)
    counted = found.groupBy("feature").agg(F.sum("toxic").alias("n1"), F.sum(1 - F.col("toxic")).alias("n0"))
    strong = counted.where(
        (F.length("feature") >= min(PREFIXES)) & (F.col("n1") >= min_documents)
        & (F.col("n1") / F.lit(total.toxic) > 15 * (F.col("n0") + 1) / F.lit(clean))
    )
    return {r.feature for r in strong.orderBy(F.desc("n1"), "feature").limit(max_features).collect()}


def fit_toxicity(examples: DataFrame, text: str = "text", label: str = "toxic", max_lines: int = 4_000) -> ToxicityModel:
    """Fit the field on whole labelled documents.

    Words are tagged by ``mark_toxic_words``.  The field then learns from at
    most ``max_lines`` lines of each label, the first by a hash of the line.
    Lines of more than ``LONG_LINE`` characters take part in pieces.
    """
    examples = examples.select(text, label).checkpoint()  # read several times
    marked = mark_toxic_words(examples, text, label)
    if not marked:
        return _HARMLESS
    words = F.transform(F.split("line", r"\s+"), lambda word: F.substring(word, 1, WORD_CHARACTERS))
    pieces = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(words) - 1) / PIECE_WORDS).cast("int")),
        lambda i: F.array_join(F.slice(words, i * PIECE_WORDS + 1, PIECE_WORDS), " "),
    )
    lines = examples.where(F.col(label).isin(0, 1)).select(
        F.col(label).cast("int").alias("toxic"), F.explode(F.split(F.lower(text), "\n")).alias("line")
    ).select("toxic", F.explode(F.when(F.length("line") <= LONG_LINE, F.array("line")).otherwise(pieces)).alias("line")).where("line != ''")
    rows = []
    for value in (0, 1):
        rows += lines.where(F.col("toxic") == value).orderBy(F.xxhash64("line"), "line").limit(max_lines).collect()
    tagged = []
    for row in rows:
        words = row.line.split()
        tagged.append((words, [int(row.toxic and any(f in marked for f in word_features(w))) for w in words]))
    model = fit_crf(tagged)

    @F.pandas_udf(ArrayType(DoubleType()))
    def totals(texts: pd.Series) -> pd.Series:
        return pd.Series(tag_texts(texts, model)[0].tolist(), dtype=object)

    known = examples.where(F.col(label).isin(0, 1)).select(
        F.col(label).cast("double").alias("y"), totals(F.col(text)).alias("x")
    ).collect()
    x = np.array([row.x for row in known]).reshape(len(known), 3)
    return replace(model, trees=fit_trees(x, np.array([row.y for row in known]), trees=30, depth=3))


def tag_texts(texts: Iterable[str | None], model: ToxicityModel) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
    """Highest, total and mean marginal, and the toxic spans (character offsets, end exclusive), of each whole text."""
    emissions, lengths, owners, texts = [], [], [], list(texts)
    memo: dict[str, float] = {}
    weights = model.weights
    heads = {name.lstrip("=")[:PREFIXES[0]] for name in weights}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            words = line.lower().split()
            if words:
                for word in set(words).difference(memo):
                    memo[word] = model.bias
                    if word.strip(PUNCTUATION)[: PREFIXES[0]] in heads:
                        memo[word] += sum(weights.get(f, 0.0) for f in word_features(word))
                emissions.append(np.fromiter(map(memo.__getitem__, words), dtype=float, count=len(words)))
                lengths.append(len(words))
                owners.append(i)
    totals, spans = np.zeros((len(texts), 3)), [[] for _ in texts]
    if not lengths:
        return totals, spans
    tagged, _, _ = marginals(np.concatenate(emissions), np.array(lengths), model.transitions)
    ends = np.cumsum(lengths)
    highest = np.maximum.reduceat(tagged, ends - lengths)
    np.maximum.at(totals[:, 0], owners, highest)
    # Words that are surely clean would add up over a long text.
    totals[:, 1] = np.bincount(owners, np.add.reduceat(np.where(tagged > 0.05, tagged, 0), ends - lengths), len(texts))
    totals[:, 2] = totals[:, 1] / np.maximum(np.bincount(owners, lengths, len(texts)), 1)
    flagged = {owners[k] for k in np.flatnonzero(highest > 0.5)}
    position = dict.fromkeys(flagged, 0)
    for k, i in enumerate(owners):
        if i in flagged:
            text = texts[i]
            for toxic in (tagged[ends[k] - lengths[k]: ends[k]] > 0.5).tolist():
                start = position[i]
                while text[start].isspace():
                    start += 1
                end = start + 1
                while end < len(text) and not text[end].isspace():
                    end += 1
                if toxic:
                    found = spans[i]
                    if found and not text[found[-1][1]: start].strip():
                        found[-1] = (found[-1][0], end)
                    else:
                        found.append((start, end))
                position[i] = end
    return totals, spans


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score", spans: str = "spans"
) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``spans``, the offsets of toxic passages in the whole text."""
    result = StructType([StructField("score", DoubleType()), StructField("spans", SPANS)])

    @F.pandas_udf(result)
    def tags(texts: pd.Series) -> pd.DataFrame:
        scores, found = [], []
        for start in range(0, len(texts), 1_000):
            totals, toxic = tag_texts(texts.iloc[start: start + 1_000], model)
            scores += (model.trees.scores(totals) if model.trees else totals[:, 0]).tolist()
            found += [[{"start": a, "end": b} for a, b in one] for one in toxic]
        return pd.DataFrame({"score": pd.Series(scores, dtype=float), "spans": pd.Series(found, dtype=object)})

    return (
        documents.withColumn("__toxicity", tags(F.col(text)))
        .withColumns({score: F.col("__toxicity.score"), spans: F.col("__toxicity.spans")})
        .drop("__toxicity")
    )
