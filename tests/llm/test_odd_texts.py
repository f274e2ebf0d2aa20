"""Broken and very long texts, licence relatives, vectors in clusters, and each stage of the corpus pipeline, on rows made up for the tests."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitchline.llm import html_text, license_scan, near_search, secret_scan


@pytest.mark.parametrize("licence, label", [
    ("GNU General Public License", None),
    ("GNU General Public License, version 2", "gpl-2"),
    ("GNU General Public License, version 3", "gpl-3"),
    ("GNU Affero General Public License version 3", "agpl-3"),
    ("GNU Lesser General Public License, version 2.1", "lgpl-2"),
    ("GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License", "lgpl-3"),
    ("Creative Commons Attribution-NonCommercial 4.0 International License", "cc-by-nc"),
    ("Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", "cc-by-nc-nd"),
    ("Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa"),
    ("Creative Commons Attribution 4.0 International License", "cc-by"),
    ("The above copyright notice and this permission notice shall be included in all copies of the Software", "mit"),
    ("permission to use, copy, modify and distribute this software for any purpose with or without fee is hereby granted", "isc"),
])
def test_licences_are_told_from_their_relatives(licence, label):
    matcher, numbers = license_scan.compile_templates()
    words = license_scan.split_words(f"This work is free under the {licence}. See the file for more.")
    assert {span[0] for span in license_scan.find_licenses(words, matcher, numbers)} == ({label} if label else set())


@pytest.mark.parametrize("page", ["<a " * 300_000, "<script " * 100_000, "</b>" * 200_000 + "<i>x" * 50_000, "<i>" * 100_000 + "</b>" * 100_000, "<! " * 300_000])
def test_broken_markup_takes_linear_time(page):
    started = time.process_time()
    html_text.page_blocks(page)
    assert time.process_time() - started < 10


def test_many_secrets_take_linear_time():
    # Made-up credentials.
    text = "".join(f"token={at:016x}q " for at in range(40_000))
    started = time.process_time()
    assert len(secret_scan.find_secrets(text, secret_scan.primed_compressor())) >= 40_000
    assert time.process_time() - started < 30


def test_forms_are_judged_by_what_they_hold():
    sign_up = "<article>Short news.</article><form>" + "Please tell us your name and all about you. " * 20 + "</form>"
    assert [text for text, role in html_text.page_blocks(sign_up) if role != html_text.FURNITURE_ROLE] == ["Short news."]
    around = "<form><nav>Menu</nav><div>The story of the day.</div><footer>End</footer></form>"
    assert [text for text, role in html_text.page_blocks(around) if role != html_text.FURNITURE_ROLE] == ["The story of the day."]


def test_every_query_gets_its_neighbours(spark):
    rng = np.random.default_rng(3)
    # Many tight clusters, some of two vectors only, one vector many times, and vectors of other lengths.
    centres = rng.normal(size=(300, 8))
    vectors = [centres[at % 300] + 1e-3 * rng.normal(size=8) for at in range(2500)]
    vectors += [v for _ in range(60) for far in [10 * rng.normal(size=8)] for v in (far, far + 1e-6)]
    vectors += [np.ones(8)] * 300 + [rng.normal(size=5) for _ in range(40)] + [rng.normal(size=3) for _ in range(3)] + [np.ones(2)]
    rows = [(at, [float(x) for x in v]) for at, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = near_search.nearest_neighbours(table, F.col("vec_id") % 7 == 0, list_rows=40, least_rows=20).collect()
    hits: dict = {}
    for row in found:
        hits.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    hit = total = 0
    for at in range(0, len(vectors), 7):
        same = [other for other, v in enumerate(vectors) if len(v) == len(vectors[at]) and other != at]
        cosine = {o: float(vectors[at] @ vectors[o] / np.linalg.norm(vectors[at]) / np.linalg.norm(vectors[o])) for o in same}
        own = sorted(hits.get(at, []))
        assert [rank for rank, _, _ in own] == list(range(1, min(5, len(same)) + 1))
        least = sorted(cosine.values(), reverse=True)[:5]
        hit += sum(score >= least[-1] - 1e-12 for _, _, score in own)
        total += len(own)
    assert hit >= 0.9 * total


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = np.random.default_rng(5)
    good = lambda: " ".join(rng.choice("amber birch cedar delta ember fjord grove hazel inlet jetty knoll larch".split(), 60)) + "."
    rows = [(at, good() if at % 4 else "buy now " * 30, "en", "web" if at % 3 else None, 0) for at in range(200)]
    rows += [(1000, None, None, None, None), (1001, "", "en", "web", 0), rows[1], (1002, rows[1][1], "en", "book", 0)]
    folder = tmp_path_factory.mktemp("corpus")
    labels = spark.createDataFrame([(at, int(at % 4 > 0), 0) for at in range(200)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_stages_keep_what_they_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = corpus_pipeline.keep_good_texts(spark, docs, corpus)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and {at for at in range(200) if at % 4} <= ids and not {at for at in range(200) if at % 4 == 0} & ids
    single = corpus_pipeline.keep_one_of_each(spark, docs, corpus)
    ids = [r.doc_id for r in single.collect()]
    assert single.columns == docs.columns and ids.count(1) == 1 and 1002 not in ids and len({1000, 1001} & set(ids)) == 1
    # A made-up credential.
    secret = documents(spark, [(1, "api_key = q8Zr2LmX0vTn5KcY7wPd", "en", "web", 30), (2, None, None, None, None)])
    hidden = {r.doc_id: r for r in corpus_pipeline.redact_credentials(spark, secret, corpus).collect()}
    assert hidden[1].text == "[assign]" and hidden[1].n_chars == 8 and hidden[2].text is None
    for stage in (corpus_pipeline.keep_one_of_each, corpus_pipeline.redact_credentials, corpus_pipeline.mix):
        assert stage(spark, docs.limit(0), corpus).collect() == []


def test_training_order_survives_storage(spark, corpus, tmp_path):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    mixed = corpus_pipeline.mix(spark, docs, corpus)
    assert mixed.columns == [*docs.columns, "position"]
    order = [r.doc_id for r in mixed.collect()]
    mixed.repartition(6).write.parquet(str(tmp_path / "mixed"))
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(str(tmp_path / "mixed")), corpus)
    rows = encoded.orderBy("position").collect()
    assert [r.doc_id for r in rows] == order and len({r.position for r in rows}) == len(rows) and all(r.restored for r in rows)
    assert corpus_pipeline.run(spark, corpus).count() > 0
