"""Parallel scans of a relational database table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Scan ``table`` with the schema the database reports.

    With a numeric ``partition_column`` the scan is split into
    ``num_partitions`` range queries between the bounds (rows outside the
    bounds still land in the first or last range).  When bounds are not
    given they are read from the table with one ``min``/``max`` query.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        row = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                 f"FROM {table}) bounds", properties=props).first().asDict()
        found = {name.lower(): value for name, value in row.items()}
        lower_bound = int(found["lo"] or 0) if lower_bound is None else lower_bound
        upper_bound = int(found["hi"] or 0) if upper_bound is None else upper_bound
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=max(upper_bound, lower_bound + 1),
                           numPartitions=num_partitions, properties=props)
