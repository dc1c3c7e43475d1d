"""Sampling documents so that sources, languages and topics reach target shares of the tokens."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portico.llm.frames import stage

MARGINS = ("source", "lang", "topic")
SINGLE_TASK_CELLS = 100_000

# Text that marks a topic, in order of precedence; texts with none of it are general.
TOPICS = {
    "licensing": ("icense", "icence", "opyright"),
    "credentials": ("password", "token =", "api_key", "secret"),
    "contact": ("@", "+1 ("),
    "listing": (" | ",),
}


def text_topic(text: Column) -> Column:
    """The first topic of which a text holds a mark."""
    found = F.lit("general")
    for topic, marks in reversed(TOPICS.items()):
        found = F.when(reduce(Column.__or__, (text.contains(m) for m in marks)), topic).otherwise(found)
    return found


def estimated_tokens(text: Column) -> Column:
    """About four bytes make a token; an empty text still has its end mark."""
    return F.ceil(F.octet_length(text) / 4) + 1


def tempered_targets(cells: DataFrame, power: float = 0.9) -> dict[str, DataFrame]:
    """Target shares proportional to a power of each value's tokens: below 1, small ones gain."""
    return {m: cells.groupBy(m).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share")) for m in MARGINS}


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3, passes: int = 20) -> DataFrame:
    """Weight cells so that their sums meet the target shares of every margin.

    ``cells`` has the margins' columns and ``tokens``; each target frame has its margin's
    column and ``share``.  Iterative proportional fitting scales the weights to one margin
    after the other until every value is within ``tolerance`` of its share, or ``passes``
    times ten rounds are done (targets that no weights can meet end there).  Values without
    a target get none of the tokens.  Adds ``weight``, which sums to 1.
    """
    for margin, target in targets.items():
        cells = cells.join(target.select(margin, F.col("share").alias(f"{margin}_share")), margin, "left")
    cells = stage(cells.withColumn("weight", F.col("tokens").cast("double")), "cells")
    small = cells.count() <= SINGLE_TASK_CELLS  # few cells are scaled without a shuffle for each margin
    for _ in range(passes):
        cells = cells.coalesce(1) if small else cells
        for _ in range(10):
            for margin in targets:
                held = F.sum("weight").over(Window.partitionBy(margin))
                cells = cells.withColumn("weight", F.when(held > 0, F.col("weight") * F.coalesce(f"{margin}_share", F.lit(0)) / held).otherwise(0.0))
        cells = stage(cells, "raked-cells")
        total = cells.agg(F.sum("weight")).first()[0] or 1.0
        if all(_off_target(cells, margin, total) <= tolerance for margin in targets):
            break
    return cells.withColumn("weight", F.col("weight") / F.lit(total)).drop(*(f"{m}_share" for m in targets))


def _off_target(cells: DataFrame, margin: str, total: float) -> float:
    """Largest relative distance of a value's weight from its share."""
    sums = cells.groupBy(margin).agg((F.sum("weight") / total).alias("held"), F.first(f"{margin}_share").alias("share"))
    shares = sums.agg(F.sum("share")).first()[0] or 1.0
    return sums.where("share > 0").agg(F.max(F.abs(F.col("held") * shares / F.col("share") - 1))).first()[0] or 0.0


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", power: float = 0.9, keep: float = 0.75, seed: int = 5,
        targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """Give each document the number of copies that brings the sample to its target mixture.

    A cell's rate follows its raked weight over its tokens, scaled so that the sample is
    expected to hold the share ``keep`` of all tokens.  ``targets`` are those of ``rake``; without
    them, the corpus's own shares are tempered by ``power``.  Cells that need more tokens than
    they have repeat their documents: a rate of 2.3 gives two copies, and a third with
    probability 0.3.  Returns ``row`` (the input's columns), ``topic``, ``tokens``,
    ``probability`` (of any copy), ``sampled`` and ``copies``.  The draw is a hash of the id, so it does
    not change when a task is repeated, and equal ids share it.  Null sources and languages
    are values like any other.
    """
    text = F.coalesce(F.col(f"row.{text_col}"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.coalesce("row.source", F.lit("")).alias("source"), F.coalesce("row.lang", F.lit("")).alias("lang"),
        text_topic(text).alias("topic"), estimated_tokens(text).alias("tokens"))
    cells = stage(rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "cells")
    raked = rake(cells, tempered_targets(cells, power) if targets is None else targets)
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    rates = stage(raked.select(*MARGINS, (F.col("weight") * (keep * total) / F.col("tokens")).alias("rate")), "rates")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"row.{id_col}")), 11) / float(1 << 53)
    mixed = rows.join(rates, list(MARGINS), "left")
    copies = (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
    return mixed.select("row", "topic", "tokens", F.least("rate", F.lit(1.0)).alias("probability"), (copies > 0).alias("sampled"), copies.alias("copies"))


def sample(mixed: DataFrame) -> DataFrame:
    """The sampled rows of ``mix``, each as often as it has copies."""
    return mixed.where("sampled").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability and number of copies of every document."""
    mixed = mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("row.doc_id", "row.source", "row.lang", "topic", "tokens", "probability", "sampled", "copies")
