"""Word set groups, repeated runs and importance resampling against brute force, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchline.llm import importance, queries, repeated_runs, word_set_join

WORDS = "amber birch cedar delta ember fjord grove hazel inlet jetty knoll larch maple north ocean pine quartz ridge stone tarn".split()


def some_words(seed: int, count: int) -> list[str]:
    return np.random.default_rng(seed).choice(WORDS, count).tolist()


def changed(words: list[str], seed: int, edits: int) -> list[str]:
    rng, words = np.random.default_rng(seed), list(words)
    for at in rng.integers(0, len(words), edits).tolist():
        words[at] = f"edit{rng.integers(10**9)}"
    return words


def table(spark, texts):
    """Documents with extra columns whose names an operator also uses."""
    rows = [(at, text, "x", 1) for at, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, rank int")


ODD = [None, "", " \t\n", "one", "One", "one two three four", "éa éa éa"]


def groups_of(texts: list[str | None], percent: int) -> dict[int, tuple[int, int]]:
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    linked = [[a != b and 100 * len(x & y) >= percent * len(x | y) > 0 for b, y in enumerate(sets)] for a, x in enumerate(sets)]
    for _ in range(len(texts)):
        after = [min([group[a], *(group[b] for b in range(len(texts)) if linked[a][b])]) for a in range(len(texts))]
        if after == group:
            break
        group = after
    return {at: (len(sets[at]), group[at]) for at in range(len(texts))}


@pytest.mark.parametrize("percent", [80, 60])
def test_word_set_groups_equal_brute_force(spark, percent):
    texts = list(ODD)
    for seed, length in enumerate([5, 6, 9, 14, 30, 80, 200, 400, 1000]):
        base = some_words(seed, length)
        texts += [" ".join(base)] * 3
        texts += [" ".join(changed(base, 100 * seed + at, 1 + length * at // 150)) for at in range(8)]
        texts += [" ".join(base[: length * part // 10]) for part in (7, 8, 9)]
    # A long passage that many otherwise different texts share.
    shared = some_words(50, 120)
    texts += [" ".join(shared + [f"own{at}w{n}" for n in range(20 + at)]) for at in range(30)]
    rows = word_set_join.similar_groups(table(spark, texts), percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == groups_of(texts, percent)


def test_word_hashes_depend_on_the_word_alone(monkeypatch):
    monkeypatch.setattr(word_set_join, "PIECE_BYTES", 40)
    text = "One\u00a0two ONE\u00A0TWO  \t é x" + " y" * 100 + " " + "z" * 90 + " x\n"
    words = text.encode().lower().split()
    hashes = word_set_join.word_hashes(text).tolist()
    assert len(hashes) == len(words) and len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
    assert len(word_set_join.word_hashes(" \n")) == len(word_set_join.word_hashes(None)) == 0


def test_word_set_groups_of_repeated_and_missing_rows(spark):
    docs = table(spark, ["a b c d e f", "A b c d e f", None])
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    rows = word_set_join.similar_groups(docs.union(docs).union(nameless)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows if r.doc_id is not None) == [
        (0, 2, 0), (0, 2, 0), (1, 2, 0), (1, 2, 0), (2, 0, 2), (2, 0, 2)]
    assert sorted((r.n_shingles, r.component_id) for r in rows if r.doc_id is None) == [(0, None), (2, None), (2, None)]
    assert word_set_join.similar_groups(docs.limit(0)).collect() == []


def runs_of(words: list, min_words: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(min_words, 3 * period) and not smaller:
                found.append((start, len(run), period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    rng = np.random.default_rng(7)
    for _ in range(1500):
        length = int(rng.integers(0, 150))
        words = rng.integers(0, rng.integers(1, 5), length)
        for _ in range(int(rng.integers(0, 4)) if length > 10 else 0):
            start, period = int(rng.integers(0, length - 5)), int(rng.integers(1, length // 2))
            for at in range(start + period, int(rng.integers(start, length))):
                words[at] = words[at - period]
        min_words = int(rng.choice([3, 6, 9, 24]))
        assert repeated_runs.find_runs(words.astype(np.int64), min_words, 3) == runs_of(words.tolist(), min_words)


def test_repeated_run_report(spark):
    long = some_words(3, 4000)
    texts = [*ODD, " ".join(long * 4), " ".join(long), "x " * 23, "x " * 24, "start " + "a  b\n" * 20 + "end", " ".join(some_words(4, 10) * 3 + ["q"] * 30)]
    rows = {r.doc_id: r for r in queries.repeated_run_report(table(spark, texts)).collect()}
    assert len(rows) == len(texts) and queries.repeated_run_report(table(spark, texts).limit(0)).collect() == []
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for at, text in enumerate(texts):
        words = (text or "").split()
        runs = [(0, 16000, 4000)] if at == len(ODD) else runs_of(words, 24) if len(words) < 1000 else []
        kept = [w for n, w in enumerate(words) if not any(start + period <= n < start + length for start, length, period in runs)]
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=(None, None, None))
        assert tuple(rows[at])[1:] == (
            len(runs), *best, best[1] and 1000 * best[1] // best[2],
            sha("".join(f"{s},{n},{p}\n" for s, n, p in runs)), sha(" ".join(kept)))


@pytest.mark.parametrize("max_words, head", [(1, 5), (2, 5), (3, 0)])
def test_resampling_equals_brute_force(spark, max_words, head):
    texts = [*ODD, *(" ".join(some_words(seed, 5 + 3 * seed)) for seed in range(60))]
    target = [" ".join(some_words(99, 50)), None, "amber amber amber Birch"]
    features = lambda text: [
        zlib.crc32(" ".join(words[at : at + n]).encode()) % 100
        for words in [(text or "").lower().split()] for n in range(1, max_words + 1) for at in range(len(words) - n + 1)]
    have, want = Counter(f for t in texts for f in features(t)), Counter(f for t in target for f in features(t))
    gain = lambda b: math.floor(1000 * math.log((want[b] + 1) * (have.total() + 100) / ((have[b] + 1) * (want.total() + 100))))
    expected = {}
    for at, text in enumerate(texts):
        weight = sum(map(gain, features(text)))
        uniform = (int(hashlib.sha256(f"7:{at}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected[at] = [len(features(text)), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None]
    able = sorted((at for at, text in enumerate(texts) if len((text or "").split()) >= 20), key=lambda at: (-expected[at][2], at))
    for rank, at in enumerate(able[: len(able) * 30 // 100], 1):
        expected[at][3] = rank
    rows = importance.resample(
        table(spark, texts), table(spark, target), max_words=max_words, buckets=100, percent=30, seed=7, head_words=head, head_pairs=head)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in rows.collect()} == expected
    assert importance.resample(table(spark, texts).limit(0), table(spark, target)).collect() == []
