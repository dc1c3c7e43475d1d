"""Prepare a text corpus for training: filter, deduplicate, mix and pack the documents table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portico.llm.frames import stage
from portico.llm.lines import without_repeated_lines
from portico.llm.mixing import mix, sample
from portico.llm.packing import packed_pieces
from portico.llm.quality import KEEP_FROM, quality_model
from portico.llm.simhash import near_texts
from portico.llm.tokens import default_tokenizer


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the decision threshold."""
    return docs.where(quality_model(spark, docs, sf_dir).score(F.col("text")) >= KEEP_FROM)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that a document of a smaller id holds."""
    kept = without_repeated_lines(docs).select("row.*")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Rows are told apart by id and text, so different texts may share an id; of equal rows
    one stays.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_texts(keyed, id_col="_row").select("_row", F.col("component_id").alias("near"))
    groups = stage(groups.join(keyed.select("_row", "doc_id").distinct(), "_row"), "near-rows")
    # Written first: a short list of groups is then joined without gathering the rows of any.
    first = stage(groups.groupBy("near").agg(F.min(F.struct("doc_id", "_row")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "near-groups")
    copies = stage(groups.join(first, "near").where("_row <> first._row").select("_row").distinct(), "near-copies")
    equal = stage(groups.groupBy("_row").count().where("count > 1").select("_row"), "equal-rows")
    kept = keyed.join(copies, "_row", "left_anti")
    once = kept.join(equal, "_row", "left_semi").dropDuplicates(["_row"])
    return kept.join(equal, "_row", "left_anti").unionByName(once).select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares."""
    return sample(mix(docs))


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' tokens and their places in training sequences."""
    return packed_pieces(docs, default_tokenizer())


STAGES = [
    ("quality", good_documents),
    ("lines", distinct_lines),
    ("near_duplicates", distinct_documents),
    ("mixing", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each to what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), f"corpus-{name}")
    return docs
