"""Prepare a text corpus for training, stage by stage.

Reject poor texts, keep one of each group of near-duplicates, redact
credentials, mix the sources and encode the result. Each stage is a function of
``(spark, docs, sf_dir)`` whose result is written as Parquet before the next
stage reads it, so a stage that fails is repeated on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm import mixture, pieces, quality, secret_scan, simhash
from pitchline.llm.queries import LEAST_QUALITY, held_out
from pitchline.session import run_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; null and empty texts are scored like others."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet").where(~held_out(F.col("doc_id")))
    score = quality.quality_score(quality.train_quality_model(docs, labels))
    return docs.where(score(F.col("text")) >= LEAST_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; all texts without words are one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in texts by their kind, and recount the characters. All documents stay."""
    hidden = docs.withColumn("text", secret_scan.redact_secrets(F.col("text")))
    return hidden.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else hidden


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source meets its target, in training order.

    A document has one row for each time that the mix reads it. The one at
    which a source meets its target is kept whole. Sorting by the added column
    ``position``, a whole number, gives the order of training, however the rows are stored.
    """
    planned = mixture.mix_sources(docs, mixture.word_count(F.col("text")))
    uses = planned.select("row", "order", F.explode("uses").alias("use")).orderBy("use.position", "order")
    columns = [F.col("row").getField(name).alias(name) for name in docs.columns if name != "position"]
    return uses.select(*columns, F.monotonically_increasing_id().alias("position"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each row, its place in training, and whether the ids decode to its text."""
    keyed = docs.select(F.struct("doc_id", "position").alias("row"), "text")
    return pieces.encode_documents(keyed, pieces.load_vocabulary(), id_col="row").select("row.*", "ids", "restored")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_each),
    ("secret scan", redact_credentials),
    ("source mix", mix),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = run_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
