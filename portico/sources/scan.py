"""Reading raw access-log input: delivered CSV files or an all-text table of their lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.functions.text import NULL_TOKENS, null_if_token
from portico.schemas import CSV_SCHEMA, RAW_COLUMNS, RAW_FIELDS, YEAR_HEADER


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def spread_input(df: DataFrame) -> DataFrame:
    """Spread a scan over ``spark.portico.inputPartitions`` tasks where the session sets it.

    Useful for a small file that arrives as one split, since parsing is CPU work; a large
    input has splits enough and needs no shuffle of its raw text.
    """
    want = df.sparkSession.conf.get("spark.portico.inputPartitions", None)
    return df.repartition(int(want)) if want else df


def apply_null_tokens(raw: DataFrame, fields=RAW_FIELDS, tokens=NULL_TOKENS) -> DataFrame:
    """Turn whole-field null-like tokens into NULL; every other value is kept as it is."""
    return raw.select(
        *[null_if_token(F.col(c), tokens).alias(c) if c in fields else F.col(c) for c in raw.columns]
    )


def scan_log_table(raw: DataFrame) -> DataFrame:
    """The raw-line table with null-like tokens read as NULL and columns in file order."""
    # Text columns get no new name: plans that read the table twice then differ in nothing and share one shuffle.
    kinds = dict(raw.dtypes)
    return apply_null_tokens(raw.select(*[c if kinds[c] == "string" else F.col(c).cast("string").alias(c) for c in RAW_COLUMNS]))


def _with_file_name(df: DataFrame) -> DataFrame:
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def read_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered CSV files with a header and an explicit all-text schema.

    Nothing is inferred; a missing path is an error.  ``source_file`` is each row's file
    base name, taken from the scan's file metadata.
    """
    df = (
        spark.read.schema(CSV_SCHEMA)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        # Keep text exactly as written: no implicit null string, no white-space trimming.
        .option("nullValue", "\u0000never\u0000")
        .option("emptyValue", "")
        # Quoted fields may hold doubled quotes and line breaks.  A file is then one split,
        # so exports should be delivered as many files rather than few large ones.
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    df = _with_file_name(df).withColumnRenamed(YEAR_HEADER, "anio")
    return apply_null_tokens(df.select(*RAW_COLUMNS))


def read_log_csv_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming counterpart of :func:`read_log_csv` over a landing directory."""
    reader = (
        spark.readStream.schema(CSV_SCHEMA)
        .option("header", True)
        .option("nullValue", "\u0000never\u0000")
        .option("emptyValue", "")
        # Quoted fields may hold doubled quotes and line breaks.  A file is then one split,
        # so exports should be delivered as many files rather than few large ones.
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = _with_file_name(reader.csv(path)).withColumnRenamed(YEAR_HEADER, "anio")
    return apply_null_tokens(df.select(*RAW_COLUMNS))
