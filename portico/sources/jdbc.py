"""Reading and writing layers from and to an external relational database over JDBC.

Reads are split into parallel range queries on a numeric column; writes go out in
batches from every partition.  The database, driver jar and credentials come from the
caller; nothing here starts or embeds a database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int,
    properties: dict | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read ``table`` with ``num_partitions`` range queries over ``partition_column``.

    Without ``bounds`` the column's min and max are fetched first with one small query.
    """
    props = dict(properties or {})
    if bounds is None:
        q = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b"
        row = spark.read.jdbc(url, q, properties=props).first()
        bounds = (int(row["lo"] or 0), int(row["hi"] or 0))
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1] + 1,
        numPartitions=num_partitions, properties=props,
    )


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: dict | None = None,
    batch_size: int = 10000,
    num_partitions: int | None = None,
) -> None:
    """Write ``df`` to ``table`` in batches, at most ``num_partitions`` connections at once."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.jdbc(url, table, mode=mode, properties=props)


def with_load_stamp(df: DataFrame, run_ts) -> DataFrame:
    """Add the run's load time as a column, for tables that record when rows arrived."""
    return df.withColumn("loaded_at", F.lit(run_ts).cast("timestamp_ntz"))
