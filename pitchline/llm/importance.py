"""Draw the documents that look most like a target corpus, by hashed n-gram importance weights.

Runs of words are counted in buckets, in the documents and in the target texts.
A document weighs as much as its features are likelier in the target than
among all documents, and documents are drawn by weight with Gumbel noise, which
amounts to sampling without replacement.

Most features are among few frequent ones. Those are counted exactly first, and
their hash states are handed to every task; only rare features are hashed anew.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.license_scan import split_words
from pitchline.llm.storage import saved
from pitchline.operators.numbering import numbered

#: Features that a task counts before it hands the counts on.
COUNTED_AT_ONCE = 500_000
#: Longer features never join the frequent ones, so that those have a bounded size.
LONGEST_FREQUENT = 64


class States(dict):
    """CRC-32 of features: looked up for frequent ones, computed for others."""

    def __missing__(self, feature: bytes) -> int:
        return crc32(feature)


@dataclass
class Vocabulary:
    """Hash states of frequent words, and of frequent pairs of words."""

    words: States = field(default_factory=States)
    pairs: dict[tuple[bytes, bytes], int] = field(default_factory=dict)

    def states(self, words: list[bytes], max_words: int) -> np.ndarray:
        """CRC-32 of every run of 1 to ``max_words`` words, joined by single spaces."""
        level = list(map(self.words.__getitem__, words))
        found = list(level)
        for length in range(2, max_words + 1):
            known = self.pairs if length == 2 else {}
            last = islice(words, length - 1, None)
            level = [
                state if (state := known.get(pair)) is not None else crc32(b" " + word, before)
                for before, word, pair in zip(level, last, zip(words, words[1:]))
            ]
            found += level
        return np.array(found, np.int64)


def frequent_features(docs: DataFrame, text_col: str, max_words: int, head_words: int, head_pairs: int) -> Vocabulary:
    """The most frequent words and pairs of words of all texts, by exact counts."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()

        def rows() -> pd.DataFrame:
            short = [(*key, n) for key, n in counts.items() if sum(map(len, key)) < LONGEST_FREQUENT]
            counts.clear()
            return pd.DataFrame(short, columns=["first", "second", "n"])

        for batch in batches:
            for text in batch["text"]:
                words = split_words(text)
                single = Counter(words)
                counts.update({(word, b""): n for word, n in single.items()})
                if max_words > 1:
                    counts.update(zip(words, words[1:]))
                if len(counts) > COUNTED_AT_ONCE:
                    yield rows()
        yield rows()

    counts = docs.select(F.col(text_col).alias("text")).mapInPandas(counted, "first binary, second binary, n long")
    totals = saved(counts.groupBy("first", "second").agg(F.sum("n").alias("n")))
    top = lambda kind, size: totals.where(kind).orderBy(F.desc("n"), "first", "second").limit(size).collect()
    words = {bytes(r.first): crc32(r.first) for r in top("second = X''", head_words)}
    pairs = top("second != X''", head_pairs) if max_words > 1 else []
    return Vocabulary(States(words), {(bytes(r.first), bytes(r.second)): crc32(r.first + b" " + r.second) for r in pairs})


def bucket_totals(docs: DataFrame, text_col: str, vocabulary: Vocabulary, max_words: int, buckets: int) -> DataFrame:
    """``(bucket, total)``: how many features of all texts fall into each bucket."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                totals += np.bincount(vocabulary.states(split_words(text), max_words) % buckets, minlength=buckets)
        filled = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": filled, "total": totals[filled]})

    counts = docs.select(F.col(text_col).alias("text")).mapInPandas(counted, "bucket long, total long")
    return counts.groupBy("bucket").agg(F.sum("total").alias("total"))


def bucket_gains(documents: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """By bucket, a thousand times the logarithm of how much likelier the target has it, with one added to every count."""
    counts = np.ones((2, buckets))
    for side, totals in enumerate((documents, target)):
        for bucket, total in totals.collect():  # at most one row per bucket
            counts[side, bucket] += total
    total, wanted = counts.sum(axis=1)
    return np.floor(1000 * np.log(counts[1] * total / (counts[0] * wanted))).astype(np.int64)


def weighed(text: Column, vocabulary: Vocabulary, gains: np.ndarray, max_words: int) -> Column:
    """Struct of a text's words, its features and the sum of their gains."""

    @F.pandas_udf("struct<n_words:long,n_features:long,weight:long>")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = split_words(text)
            states = vocabulary.states(words, max_words)
            rows.append((len(words), len(states), int(gains[states % len(gains)].sum())))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return of(text)


def gumbel_noise(key: Column, seed: int) -> Column:
    """A thousand times a Gumbel variate, rounded down, fixed by the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
    max_words: int = 2,
    buckets: int = 10_000,
    min_words: int = 20,
    percent: int = 10,
    seed: int = 2024,
    head_words: int = 50_000,
    head_pairs: int = 50_000,
) -> DataFrame:
    """``(id, n_features, weight, score, rank)``, one row per document.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A to Z lower-cased; features are all runs of 1 to ``max_words``
    words, repeats counted. Of the documents with ``min_words`` words or more,
    ``percent`` per cent are drawn: those with the highest scores, ranked from 1,
    ties to the smaller id. Others have no rank.

    Null and empty texts have no features and weigh 0. Repeated rows each count
    and can each be drawn. Without target texts every bucket's gain comes from the
    documents alone. Other columns are ignored; an empty table gives an empty result.
    """
    vocabulary = frequent_features(docs, text_col, max_words, head_words, head_pairs)
    totals = [bucket_totals(table, column, vocabulary, max_words, buckets) for table, column in ((docs, text_col), (target, target_col))]
    gains = bucket_gains(*totals, buckets)
    rows = saved(docs.select(F.col(id_col).alias("doc"), weighed(F.col(text_col), vocabulary, gains, max_words).alias("of")))
    rows = rows.select("doc", "of.*", (F.col("of.weight") + gumbel_noise(F.col("doc"), seed)).alias("score"))
    long_enough = F.col("n_words") >= min_words
    drawn = rows.where(long_enough).count() * percent // 100
    ranked = numbered(rows.withColumn("candidate", long_enough), [F.desc("candidate"), F.desc("score"), "doc"], "rank")
    return ranked.select(
        F.col("doc").alias(id_col), "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    )
