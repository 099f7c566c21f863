"""Relational database source and sink over JDBC.

The reader pushes an aliased SQL subquery to the database and splits it into
parallel range reads on a date column, so a large stored daily table is not
pulled through one connection. The sink appends with batched inserts from
every partition.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcTarget:
    """Connection settings supplied by the caller (never written into code)."""

    url: str
    driver: str | None = None
    properties: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = dict(self.properties)
        opts["url"] = self.url
        if self.driver:
            opts["driver"] = self.driver
        return opts


def read_query(
    spark: SparkSession,
    target: JdbcTarget,
    query: str,
    alias: str = "q",
    partition_column: str | None = None,
    lower_bound: str | None = None,
    upper_bound: str | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Read the result of a SQL subquery, e.g. ``select * from daily_usage``.

    With `partition_column` (a date or number) and bounds, Spark issues
    `num_partitions` range queries in parallel.
    """
    reader = spark.read.format("jdbc").options(**target.options()).option("dbtable", f"({query}) {alias}")
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def append(df: DataFrame, target: JdbcTarget, table: str, batch_size: int = 10_000) -> None:
    """Append rows to a database table. Not idempotent: a rerun appends again."""
    (
        df.write.format("jdbc")
        .options(**target.options())
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .mode("append")
        .save()
    )
