"""Near-duplicate documents by SimHash, matched by meeting in the middle.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits both lie
within half that distance of some value between them. Each fingerprint
therefore emits every value in the ball of half the radius, a shuffle brings
equal values together, and the fingerprints that meet there are verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchline.llm.components import connected_components
from pitchline.llm.storage import saved

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 16_320


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text as a signed 64-bit number.

    Words are separated by ASCII white space, with A to Z lower-cased. A bit is
    set if it is set in more than half of the shingles' hashes. A text with
    fewer words than a shingle is one shingle; a text without words, or null,
    has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    count = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:count], ends[-count:]
    votes = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, count, SHINGLES_AT_ONCE):
        spans = zip(starts[at : at + SHINGLES_AT_ONCE].tolist(), ends[at : at + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[start:end], HASH_SEED) for start, end in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
        # Bytes can hold sums of up to 255 rows, and adding bytes is fastest.
        whole = len(bits) // 255 * 255
        votes += bits[:whole].reshape(-1, 255, BITS).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        votes += bits[whole:].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(votes * 2 > count).view(np.int64)[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """Column of signed 64-bit fingerprints of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return of(text)


def fingerprint_hex(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), BITS // 4, "0"))


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(left, right)`` links that connect all distinct fingerprints within ``max_bits`` bits.

    All fingerprints that meet at one value are within ``max_bits`` of each
    other, so linking each to the next connects them all without listing every
    pair. No value gathers more rows than the ball holds (65 for two bits).
    """
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits must be even, so that half of it is a whole number of bits")
    masks = [sum(1 << bit for bit in chosen) for size in range(max_bits // 2 + 1) for chosen in combinations(range(BITS), size)]
    signed = F.array(*(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("long") for mask in masks))
    variants = prints.select(
        "fingerprint", F.explode(F.transform(signed, lambda mask: F.col("fingerprint").bitwiseXOR(mask))).alias("variant")
    )
    previous = F.lag("fingerprint").over(Window.partitionBy("variant").orderBy("fingerprint"))
    return (
        variants.select(previous.alias("left"), F.col("fingerprint").alias("right"))
        .where(F.col("left").isNotNull() & (F.bit_count(F.col("left").bitwiseXOR(F.col("right"))) <= max_bits))
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``(id, fingerprint, component_id)``, one row per input row.

    Documents link when their fingerprints differ in ``max_bits`` bits or
    fewer; ``component_id`` is the smallest id reachable over links, the
    document's own included. Null and empty texts have fingerprint 0 and link
    like any other. Rows may repeat; a null id keeps its row and is never the
    smallest unless the whole group has no id. Other columns are ignored. An
    empty table gives an empty result.

    Copies collapse to one row per fingerprint before anything is compared.
    """
    prints = saved(docs.select(F.col(id_col).alias("doc"), simhash(F.col(text_col), shingle_words).alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc").alias("first_doc"))
    roots = connected_components(fingerprint_links(distinct, max_bits), "left", "right")
    members = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    linked = saved(distinct.join(members, F.col("fingerprint") == F.col("node")).select("fingerprint", "first_doc", "root"))
    # Both sides are read from storage, so that Spark can split the join of a large group.
    smallest = saved(linked.groupBy("root").agg(F.min("first_doc").alias("smallest")))
    linked = linked.join(smallest, "root").select(F.col("fingerprint").alias("linked"), "smallest")
    # Read from storage, so that Spark can split the join where many documents share a fingerprint.
    groups = saved(
        distinct.join(linked, F.col("fingerprint") == F.col("linked"), "left").select(
            "fingerprint", F.coalesce("smallest", "first_doc").alias("component_id")
        )
    )
    return prints.join(groups, "fingerprint").select(F.col("doc").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest id.

    Columns and values of kept rows are unchanged. Rows that repeat an id and a
    text are one document, of which one row stays. A group without any id keeps
    one row too. An empty table stays empty.
    """
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    groups = near_duplicate_groups(docs.select(key.alias("key"), text_col), "key", text_col, shingle_words, max_bits)
    same = ["id_hash", "text_hash"]
    kept = groups.select("component_id.*").select(F.xxhash64("id").alias("id_hash"), "text_hash").distinct()
    rows = docs.select(
        F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"),
        F.xxhash64(id_col).alias("id_hash"),
        F.xxhash64(text_col).alias("text_hash"),
    )
    one = rows.join(kept, same, "left_semi").dropDuplicates(same)
    return one.select(*(F.col("row").getField(name).alias(name) for name in docs.columns))
