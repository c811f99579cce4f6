"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
word shingles.  Documents link where fingerprints differ in at most two bits.

Candidates come from seven tables.  The bits are dealt to the seven non-zero
vectors of three bits, and table v keeps the bits whose vector has an odd
product with v.  For any two differing bits some v has an even product with
both, so every pair within two bits agrees on all kept bits of some table: no
pair is missed.

Inside a bucket no pairs are listed.  Each fingerprint names itself and its
one-bit neighbours (only bits the table ignores can differ); two fingerprints
are within two bits exactly when they name a common neighbour, and at most 65
can name the same one.  Work grows with the number of distinct fingerprints,
however large a group of copies is.

Defined results: NULL, empty and blank texts have fingerprint zero and link
like any other; a NULL id takes part through its text but never names a
component unless all ids there are NULL.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from areastats.operators.components import connected_components

SEED = 42
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit fingerprint: a bit is 1 if it is set in over half of the shingle hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        hashes = [xxhash.xxh64_intdigest(b" ".join(words), SEED)]
    else:
        shifted = (words[i:] for i in range(shingle_words))
        hashes = [xxhash.xxh64_intdigest(shingle, SEED) for shingle in map(b" ".join, zip(*shifted))]
    octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BITS_OF_BYTE for i in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def add_simhash(
    documents: DataFrame, text: str = "text", fingerprint: str = "fingerprint", shingle_words: int = 3
) -> DataFrame:
    """``documents`` with the fingerprint of every whole text, as a signed long."""

    @F.pandas_udf(LongType())
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return documents.withColumn(fingerprint, fingerprints(F.col(text)))


def covering_masks() -> list[int]:
    """The kept bits of the seven tables, as signed longs."""
    masks = []
    for table in range(1, 8):
        kept = sum(1 << bit for bit in range(64) if ((bit % 7 + 1) & table).bit_count() % 2)
        masks.append(kept - (1 << 64) if kept >> 63 else kept)
    return masks


def _signed_bits(mask: int) -> list[int]:
    return [(1 << bit) - ((1 << 64) if bit == 63 else 0) for bit in range(64) if not mask >> bit & 1]


def link_fingerprints(distinct: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all values of ``fingerprint`` within two bits, each to the smallest of a neighbour."""
    masks = covering_masks()
    tables = distinct.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("table", "kept"),
    )
    shared = (
        tables.groupBy("table", "kept")
        .agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
        .where("low != high")
        .select("table", "kept")
    )
    ignored = F.array(*[F.array(F.lit(0).cast("long"), *map(F.lit, _signed_bits(m))).cast("array<long>") for m in masks])
    named = (
        tables.join(shared, ["table", "kept"], "left_semi")
        .select("fingerprint", F.explode(F.get(ignored, F.col("table"))).alias("flip"))
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("neighbour"))
    )
    groups = named.groupBy("neighbour").agg(F.collect_set("fingerprint").alias("members")).where(F.size("members") > 1)
    return groups.select(F.explode("members").alias("a"), F.array_min("members").alias("b")).where("a != b")


def _linked(hashed: DataFrame, first: Column) -> DataFrame:
    """(fingerprint, component, first): the smallest ``first`` of each fingerprint, and the component it belongs to."""
    distinct = hashed.groupBy("fingerprint").agg(F.min(first).alias("first"))
    components = connected_components(link_fingerprints(distinct.select("fingerprint")))
    return distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def group_near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3
) -> DataFrame:
    """(doc_id, fingerprint, component_id) per document row.

    ``component_id`` is the smallest id among all documents reachable over
    links of at most two differing bits, the document itself included.
    """
    hashed = add_simhash(
        documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle_words=shingle_words
    ).drop("text").checkpoint()
    linked = _linked(hashed, F.col("doc_id"))
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = linked.join(smallest, "component").select("fingerprint", "component_id")
    return hashed.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row of each group: the one with the smallest id, then the smallest hash of the text.  NULL ids come last."""
    # One key that is never NULL, so that texts move once: for the join, and in the same place for repeated rows.
    place = F.struct(
        F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash")
    )
    hashed = add_simhash(
        documents.select(F.col(text).alias("text"), place.alias("__place")), shingle_words=shingle_words
    ).drop("text").checkpoint()
    chosen = _linked(hashed, F.col("__place")).groupBy("component").agg(F.min("first").alias("__place")).select("__place")
    kept = documents.withColumn("__place", place).join(chosen, "__place", "left_semi")
    # Rows with equal id and text are all chosen; one stays.
    return kept.dropDuplicates(["__place"]).drop("__place").select(*documents.columns)
