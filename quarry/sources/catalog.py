"""Catalog tables partitioned by a load date.

A partitioned table lets a query for one day read only that day's folder
(the plan shows it under ``PartitionFilters``), and lets a reload replace one
day without touching the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import checkpoint_table


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_partitioned_table(
    spark: SparkSession, table: str, like: DataFrame, partition_col: str, location: str
) -> None:
    """Create a Parquet table with ``like``'s columns, partitioned by ``partition_col``,
    unless it exists."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({cols}) USING parquet "
        f"PARTITIONED BY (`{partition_col}`) LOCATION '{location}'"
    )


def create_bucketed_table(df: DataFrame, table: str, key: str, buckets: int, location: str) -> DataFrame:
    """Store ``df`` as a new table that keeps rows of one ``key`` together, and read it back.

    Tables with equally many buckets join and group on their keys without moving
    a row.  Rows are placed before they are written, so each bucket is one file.
    """
    placed = df.repartition(buckets, key)
    placed.write.bucketBy(buckets, key).sortBy(key).option("path", location).saveAsTable(_quote(table))
    return df.sparkSession.table(_quote(table))


def table_location(spark: SparkSession, table: str) -> str:
    """Storage folder of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace exactly the partitions present in ``df``; others stay untouched.

    The rows are written into the table's folder with dynamic partition
    overwrite, then the catalog learns the partitions and drops cached file
    listings.
    """
    spark = df.sparkSession
    order = spark.table(table).columns
    parts = partition_columns(spark, table)
    (
        df.select(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(table_location(spark, table))
    )
    spark.sql(f"ALTER TABLE {_quote(table)} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)


def replace_partitions(df: DataFrame, table: str, partition_col: str, values: list[str]) -> None:
    """Make ``df`` the whole content of the partitions ``values``; one without rows
    in ``df`` holds none afterwards.  ``df`` may read the table itself: it is
    checkpointed before anything is replaced."""
    spark = df.sparkSession
    df = checkpoint_table(df)
    overwrite_partitions(df, table)
    left = {r[0] for r in df.select(partition_col).distinct().collect()}
    stored = {r.partition for r in spark.sql(f"SHOW PARTITIONS {_quote(table)}").collect()}
    nothing = spark.createDataFrame([], df.drop(partition_col).schema)
    for value in values:
        if value not in left and f"{partition_col}={value}" in stored:
            nothing.write.mode("overwrite").parquet(f"{table_location(spark, table)}/{partition_col}={value}")
    spark.catalog.refreshTable(table)


def read_partition(spark: SparkSession, table: str, partition_col: str, value: str) -> DataFrame:
    """Rows of one partition; other partitions are pruned, not read."""
    return spark.table(table).where(F.col(partition_col) == F.lit(value))

