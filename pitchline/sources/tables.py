"""Reading and writing tables.

Every input is read with its declared schema. Tables live as
``<base_dir>/<name>.parquet`` (a file or a folder of part files); CSV inputs
are read with a header and cast by column name.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchline.session import run_path, shuffles_removed
from pitchline.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip whitespace around column names, as hand-edited headers often carry it."""
    return df.toDF(*[c.strip() for c in df.columns])


#: Quotes are doubled, and white space and line breaks kept, so that text comes back as written.
CSV_FORMAT = {
    "header": True, "quote": '"', "escape": '"', "multiLine": True,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, strict: bool = True) -> DataFrame:
    """Read a headed CSV and cast each declared column by name.

    Integers that some writers print as ``2.0`` are read through double.
    Columns absent from the file come back as NULL, as do fields with nothing
    in them; two quotes are empty text. Text that doesn't fit its column's type
    fails the job with the column and the text, or is NULL if not ``strict``.
    """
    raw = trim_column_names(spark.read.options(**CSV_FORMAT, nullValue="\0").csv(path))
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(field.name)
        value = c.try_cast(field.dataType)
        if field.dataType.typeName() in ("integer", "long"):
            value = F.coalesce(value, c.try_cast("double").try_cast(field.dataType))
        if strict and field.dataType.typeName() != "string":
            misfit = F.raise_error(F.format_string(f"{field.name} is no {field.dataType.simpleString()}: %s", c))
            value = F.when(value.isNull() & (F.trim(c) != ""), misfit.cast(field.dataType)).otherwise(value)
        cols.append(value.alias(field.name))
    return raw.select(*cols)


def read_many(
    spark: SparkSession, paths: Sequence[str], schema: StructType, seq_col: str = "file_seq"
) -> DataFrame:
    """Stack several files of one table by column name, recording each row's file.

    Duplicates across files are kept; ``seq_col`` holds the file's position
    in ``paths`` so later steps can prefer the newest file.
    """
    frames = []
    for i, path in enumerate(paths):
        if path.rstrip("/").endswith(".csv"):
            df = read_csv_typed(spark, path, schema)
        else:
            df = spark.read.schema(schema).parquet(path)
        frames.append(df.withColumn(seq_col, F.lit(i).cast("int")))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a Parquet table; a rerun replaces it, never appends twice."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a headed CSV export, which ``read_csv_typed`` reads back unchanged.

    NULL is written as nothing and empty text as two quotes. Times keep their microseconds.
    Files are compressed with gzip, as plain ones take several times the space of the tables.
    """
    writer = df.write.mode("overwrite").options(**CSV_FORMAT, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    with shuffles_removed(df.sparkSession):
        writer.csv(path, compression="gzip")


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result once to the session's shared folder and read it back.

    A job that uses one expensive intermediate in several branches reads
    this copy instead of recomputing it in each branch; reads keep column
    pruning and filter pushdown, and the lineage ends here, so a lost
    executor does not recompute the upstream shuffles.
    """
    spark = df.sparkSession
    path = run_path(spark, name)
    with shuffles_removed(spark):
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
