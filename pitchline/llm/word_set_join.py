"""Join documents whose sets of word shingles are alike, by exact Jaccard similarity.

Sets are banded by size, and within a band the range of hash values is cut into
so many parts that two similar sets must agree on one part altogether. Sets
that agree on a part meet in one tile. There, bitmaps bound the overlap of two
sets from above, and only pairs that can still reach the similarity have their
sorted arrays intersected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchline.llm.components import connected_components
from pitchline.llm.storage import saved
from pitchline.sources.tables import stage_table

BITMAP_BITS = 1024
BAND_GROWTH = 1.3
#: Bytes of a text whose words are hashed in one go.
PIECE_BYTES = 1 << 20
SPACES = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
BASE = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread whole numbers evenly over 64 bits; different numbers stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


CODES = mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=64)
def powers(base: int, count: int) -> np.ndarray:
    values = np.full(count, base, np.uint64)
    values[0] = 1
    return np.multiply.accumulate(values)


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of a text's words, in order.

    A word's hash is a polynomial in its bytes. Running sums over the text give
    all of them at once: the difference between a word's end and start, shifted
    back by the start.
    """
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    edges = np.flatnonzero(np.diff(SPACES[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        first = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, first + PIECE_BYTES, "right")))
        size = int(ends[stop - 1] - first)
        # Sizes are rounded up, so that few lists of powers serve all texts.
        known = 1 << size.bit_length()
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(CODES[data[first : first + size]] * powers(BASE, known)[:size], out=sums[1:])
        own = sums[ends[at:stop] - first] - sums[starts[at:stop] - first]
        hashes[at:stop] = mixed(own * powers(pow(BASE, -1, 1 << 64), known)[starts[at:stop] - first])
        at = stop
    return hashes


def shingle_hashes(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; see ``similar_groups`` for what a word is."""
    each = word_hashes(text)
    if not len(each):
        return each
    length = min(shingle_words, len(each))
    count = len(each) - length + 1
    joined = np.full(count, length, np.uint64)
    for at in range(length):
        joined = joined * np.uint64(BASE) + each[at : at + count]
    joined = np.sort(mixed(joined))
    return joined[np.concatenate(([True], joined[1:] != joined[:-1]))]


@lru_cache(maxsize=4096)
def bands_of(size: int, percent: int) -> tuple[tuple[int, int], ...]:
    """``(band, differences)`` of every band in which a set of this size meets similar ones.

    A band holds the sizes from its start to its end, and those larger sizes
    that can still be similar to them. ``differences`` is how many elements at
    most are in only one of two similar sets of the band.
    """
    found, start = [], 1
    while start <= size:
        end = max(start, int(start * BAND_GROWTH))
        largest = end * 100 // percent
        if size <= largest:
            found.append((start, (100 - percent) * (end + largest) // (100 + percent)))
        start = end + 1
    return tuple(found)


def tile_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the tiles in which a set meets every set that is similar but not equal to it.

    A difference spoils at most one part, so with more parts than differences
    two similar sets agree on some part. Agreeing on an empty part says nothing:
    a set with too few filled parts also goes by its lowest hashes, of
    which two similar sets share one.
    """
    keys, sparse = [], False
    totals = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(hashes + np.uint64(1)), dtype=np.uint64)))
    for band, differences in bands_of(len(hashes), percent):
        if not differences:
            continue
        parts = differences + 1 + differences // 6
        edges = np.searchsorted(hashes, np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts))
        edges = np.concatenate(([0], edges, [len(hashes)]))
        filled = np.flatnonzero(np.diff(edges))
        names = mixed(filled.astype(np.uint64) + np.uint64(band << 32))
        keys.append(mixed((totals[edges[filled + 1]] - totals[edges[filled]]) ^ names))
        sparse |= len(filled) <= differences
    if sparse:
        lowest = len(hashes) - -(-percent * len(hashes) // 100) + 1
        keys.append(mixed(hashes[:lowest] ^ np.uint64(0xA5A5A5A5A5A5A5A5)))
    return np.concatenate(keys).view(np.int64) if keys else np.empty(0, np.int64)


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """One bit per bucket of hashes: whether an odd number of elements fall into it."""
    odd = np.bincount((hashes & np.uint64(BITMAP_BITS - 1)).astype(np.int64), minlength=BITMAP_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def summarised(text: Column, shingle_words: int) -> Column:
    """Struct of a text's set size, digest and bitmap."""

    @F.pandas_udf("struct<n_shingles:long,digest:binary,bits:array<long>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_hashes(text, shingle_words) for text in texts]
        return pd.DataFrame(
            {
                "n_shingles": np.array([len(s) for s in sets], np.int64),
                "digest": pd.Series([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], dtype=object),
                "bits": pd.Series([bitmap(s) for s in sets], dtype=object),
            }
        )

    return of(text)


def tiles(text: Column, shingle_words: int, percent: int) -> Column:
    """Keys of the tiles in which a text's shingle set takes part."""

    @F.pandas_udf("array<long>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([tile_keys(shingle_hashes(text, shingle_words), percent) for text in texts], dtype=object)

    return of(text)


def overlap(left: np.ndarray, right: np.ndarray) -> int:
    """Common elements of two sorted arrays without repeats."""
    if len(left) > len(right):
        left, right = right, left
    if not len(left):
        return 0
    places = np.searchsorted(right, left)
    return int(np.count_nonzero(right[np.minimum(places, len(right) - 1)] == left))


def alike(left: Column, right: Column, shingle_words: int, percent: int) -> Column:
    """Whether two texts' shingle sets reach the similarity, by intersecting their sorted arrays."""

    @F.pandas_udf("boolean")
    def of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        # One text is often compared with many others in a row.
        set_of = lru_cache(maxsize=64)(lambda text: shingle_hashes(text, shingle_words))
        for lefts, rights in batches:
            found = []
            for one, other in zip(map(set_of, lefts), map(set_of, rights)):
                common = overlap(one, other)
                found.append(100 * common >= percent * (len(one) + len(other) - common) > 0)
            yield pd.Series(found, dtype=bool)

    return of(left, right)


def may_be_alike(left: str, right: str, percent: int) -> Column:
    """Whether sizes and bitmaps leave room for the similarity; ``left`` and ``right`` name summary structs."""
    differing = sum((F.bit_count(F.col(f"{left}.bits")[at].bitwiseXOR(F.col(f"{right}.bits")[at])) for at in range(BITMAP_BITS // 64)), F.lit(0))
    sizes = F.col(f"{left}.n_shingles") + F.col(f"{right}.n_shingles")
    # Each bit that differs stands for an element that only one of both sets has.
    return differing * (100 + percent) <= sizes * (100 - percent)


def _verified(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those ``(left, right)`` pairs whose texts are alike."""
    pairs = stage_table(pairs, "text_pairs")

    def side(name: str) -> DataFrame:
        return texts.select(F.col("doc").alias(name), F.col("text").alias(f"{name}_text")).join(pairs.select(name).distinct(), name, "left_semi")

    rows = pairs.join(side("left"), "left").join(side("right"), "right")
    return saved(rows.where(alike(F.col("left_text"), F.col("right_text"), shingle_words, percent)).select("left", "right"))


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """``(id, n_shingles, component_id)``, one row per input row.

    Words are separated by ASCII white space, with A to Z lower-cased. A
    document's set holds its distinct shingles of ``shingle_words`` words; a
    shorter text is one shingle. Two documents link when the intersection of
    their sets is at least ``percent`` per cent of the union; ``component_id``
    is the smallest id reachable over links, the document's own included.

    Null and empty texts have an empty set and link with nothing. Repeated rows
    get equal results. Rows without an id get no component and link with nothing.
    Other columns are ignored, and an empty table gives an empty result.

    Equal sets are one set from the start. In each tile, all sets are first
    compared with the tile's smallest id; that alone joins groups of near copies.
    What remains are tiles that hold several groups, where the members outside
    the largest group are compared with those of other groups. No link is lost,
    and no group is listed as pairs.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    sets = stage_table(rows.select("doc", summarised(F.col("text"), shingle_words).alias("set")), "shingle_sets")
    filled = sets.where("doc IS NOT NULL AND set.n_shingles > 0")
    classes = stage_table(filled.groupBy("set.digest").agg(F.min("doc").alias("first_doc")), "equal_sets")
    owned = filled.select("doc", "set.digest").join(classes, "digest")
    copies = stage_table(owned.groupBy("doc").agg(F.min(F.col("first_doc") < F.col("doc")).alias("copy")).where("copy").select("doc"), "copies")
    # Far fewer documents are copies than not, so leaving those out moves the least text.
    texts = rows.where("doc IS NOT NULL").join(copies, "doc", "left_anti")
    summaries = filled.join(copies, "doc", "left_anti").distinct()

    in_tile = Window.partitionBy("tile")
    met = (
        texts.select("doc", F.explode(tiles(F.col("text"), shingle_words, percent)).alias("tile"))
        .select("tile", "doc", F.min("doc").over(in_tile).alias("lead"), F.max("doc").over(in_tile).alias("last"))
        .where("lead < last")
        .drop("last")
    )
    met = stage_table(met, "tiles")
    summary = lambda name: summaries.select(F.col("doc").alias(name), F.col("set").alias(f"{name}_set"))
    led = met.where("doc > lead").select(F.col("lead").alias("left"), F.col("doc").alias("right")).distinct()
    led = led.join(summary("left"), "left").join(summary("right"), "right").where(may_be_alike("left_set", "right_set", percent))
    links = _verified(led.select("left", "right").distinct(), rows, shingle_words, percent)
    roots = connected_components(links, "left", "right")

    group = F.coalesce("root", "doc")
    placed = met.join(roots.withColumnRenamed("node", "doc"), "doc", "left").select("tile", "doc", "lead", group.alias("group"))
    parts = placed.groupBy("tile", "group").agg(F.count("*").alias("members"))
    largest = parts.groupBy("tile").agg(F.max_by("group", F.struct("members", "group")).alias("largest"), F.count("*").alias("groups"))
    open_tiles = placed.where("doc != lead").join(largest.where("groups > 1").drop("groups"), "tile")
    open_tiles = stage_table(open_tiles.join(summaries.select("doc", "set"), "doc"), "open_tiles")
    outside, others = open_tiles.where("group != largest").alias("a"), open_tiles.alias("b")
    once = F.expr("a.tile = b.tile AND a.group != b.group AND (b.group = b.largest OR a.doc < b.doc)")
    crossing = outside.join(others, once & may_be_alike("a.set", "b.set", percent)).select(
        F.least("a.doc", "b.doc").alias("left"), F.greatest("a.doc", "b.doc").alias("right")
    )
    more = _verified(crossing.distinct(), rows, shingle_words, percent)
    if not more.isEmpty():
        known = roots.select(F.col("node").alias("left"), F.col("root").alias("right"))
        roots = connected_components(known.unionByName(more), "left", "right")

    grouped = classes.join(roots, F.col("first_doc") == F.col("node"), "left").select(
        "digest", F.coalesce("root", "first_doc").alias("group")
    )
    # Read from storage, so that Spark can split the join where many documents have the same set.
    grouped = stage_table(grouped, "set_groups")
    linked = sets.select("doc", "set.n_shingles", F.when(F.col("set.n_shingles") > 0, F.col("set.digest")).alias("digest"))
    return linked.join(grouped, "digest", "left").select(
        F.col("doc").alias(id_col), "n_shingles", F.when(F.col("doc").isNotNull(), F.coalesce("group", "doc")).alias("component_id")
    )
