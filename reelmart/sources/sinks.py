"""Writers: plain tables, document collections and clustered layouts.

Tables are immutable files: a job always writes to a new folder and
readers switch to it afterwards.  Writing over a folder that the same plan
reads from is refused by Spark and never attempted here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                fmt: str = "parquet", partition_by: Sequence[str] = ()) -> str:
    """Materialise a result (``SELECT INTO`` / ``INSERT ... SELECT``) and return its path.

    ``mode`` is ``errorifexists`` for a new table or ``append`` to add rows.
    """
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_documents(docs: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace a whole document collection in one write.

    Nested columns stay nested (Parquet groups or JSON objects), never text.
    """
    docs.write.mode("overwrite").format(fmt).save(path)
    return path


def write_clustered(df: DataFrame, path: str, partition_by: Sequence[str],
                    sort_by: Sequence[str], files_per_partition: int | None = None,
                    fmt: str = "parquet") -> str:
    """Lay a table out for filters: folders per ``partition_by`` value, rows sorted by ``sort_by``.

    Rows are range-partitioned on ``partition_by + sort_by`` before the
    write, so a large partition value is spread over several tasks and
    files while each file holds a narrow, sorted key range (good Parquet
    min/max statistics for row-group skipping).
    """
    spark = df.sparkSession
    n = files_per_partition or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = [*partition_by, *sort_by]
    (df.repartitionByRange(n, *[F.col(c) for c in keys])
       .sortWithinPartitions(*keys)
       .write.mode("errorifexists").format(fmt).partitionBy(*partition_by).save(path))
    return path


def write_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int,
                   fmt: str = "parquet") -> DataFrame:
    """Save ``df`` as a table bucketed and sorted on ``key``; returns the table.

    Two tables bucketed the same way on their join key (for example orders
    and order lines on ``orderid``) are joined without a shuffle on either
    side: each task reads matching buckets.  The files go to ``path``; the
    table name is registered in the session catalog.
    """
    (df.write.mode("errorifexists").format(fmt).bucketBy(buckets, key).sortBy(key)
       .option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)
