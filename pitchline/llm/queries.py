"""The corpus operators applied to the tables of a folder, each a function of ``(spark, base_dir)``."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm import (
    exact_search, html_text, importance, license_scan, mixture, near_search, pieces, quality, repeated_runs, secret_scan, simhash,
    warc, word_set_join,
)
from pitchline.llm.storage import saved
from pitchline.session import work_path

#: One vector in so many is a search query.
QUERY_STEP = 50
#: One document in so many is held out from quality training.
FOLDS = 5
#: Texts that score lower are rejected.
LEAST_QUALITY = 0.3


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, base_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", simhash.fingerprint_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document: counts of the known forms, all places, and the highest novelty."""
    scanned = secret_scan.scan_secrets(_table(spark, base_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != "novel")
    return scanned.select(
        "doc_id",
        of_kind("assign").alias("n_assign"),
        of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"),
        F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secrets")).alias("spans"),
        F.array_max(F.transform("secrets", lambda s: s["novelty"])).alias("novelty"),
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that every document names or quotes; the score is the largest covered share of a template."""
    scanned = license_scan.scan_licenses(_table(spark, base_dir, "documents")).select("doc_id", "licenses.*")
    phrases = F.filter("spans", lambda s: s["phrase"])
    starts = F.transform(phrases, lambda s: s["start"].cast("long"))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"),
    )


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and report each record and the archive that holds it."""
    archives = warc.write_archives(_table(spark, base_dir, "pages"), work_path(spark, "archives", uuid.uuid4().hex))
    return warc.read_archives(archives).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "valid",
        "archive",
    )


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.main_text(_table(spark, base_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training plan of every document, in training order: words taken, and when they are first read."""
    docs = _table(spark, base_dir, "documents")
    sizes = saved(docs.select("doc_id", "source", mixture.word_count(F.col("text")).alias("size")))
    planned = mixture.mix_sources(sizes, F.col("size")).withColumn("position", F.get("uses", F.lit(0))["position"])
    return planned.orderBy(F.asc_nulls_last("position"), "order").select(
        "row.doc_id", "size", "source_size", "target", "taken", "position"
    )


def highest_inner_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    return exact_search.top_inner_products(_table(spark, base_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth vector, by cosine."""
    return near_search.nearest_neighbours(_table(spark, base_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of them."""
    docs = _table(spark, base_dir, "documents")
    labels = _table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    score = quality.quality_score(quality.train_quality_model(docs, labels))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= LEAST_QUALITY).cast("int")
    )


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    encoded = pieces.encode_documents(_table(spark, base_dir, "documents"), pieces.load_vocabulary())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "restored")


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much every document looks like the benchmark's texts, and the tenth drawn by it."""
    docs, target = _table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark")
    return importance.resample(docs, target, max_words=1, buckets=10_000, min_words=20, percent=10, seed=2024)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths or more of their five-word shingles."""
    return word_set_join.similar_groups(_table(spark, base_dir, "documents"), shingle_words=5, percent=80)


def repeated_run_report(docs: DataFrame) -> DataFrame:
    """Runs in the texts of ``(doc_id, text)``: their number, the most repeated one, and digests of all and of the collapsed text.

    Of runs that repeat equally often, the first counts, then that with the smaller period.
    """
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    found = docs.select("doc_id", repeated_runs.repeated_runs(F.col("text"), min_words=24, min_repeats=3).alias("found"))
    found = found.select("doc_id", "found.*")
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.aggregate("runs", none, lambda best, run: F.when(more(best, run), run).otherwise(best)).alias("best"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "best.*", F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256",
    )
