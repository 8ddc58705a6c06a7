"""Loading the raw tables.

``load_tables`` returns a :class:`Tables` bundle of lazily read DataFrames,
each read with its declared schema so that Parquet column pruning and
filter push-down reach the files.  ``load_raw_tables`` additionally checks
every file's schema against the declaration and reports row counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from reelmart.sources.schemas import RAW_TABLES, schema_of


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


class Tables(Mapping):
    """A bundle of named DataFrames; also reachable as attributes."""

    def __init__(self, frames: Mapping[str, DataFrame]):
        self._frames = dict(frames)

    def __getitem__(self, name: str) -> DataFrame:
        return self._frames[name]

    def __iter__(self):
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)

    def __getattr__(self, name: str) -> DataFrame:
        try:
            return self._frames[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new bundle with some tables swapped for new versions."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(merged)


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    suffix = {"parquet": ".parquet", "csv": ".csv.gz", "json": ".json"}.get(fmt, "")
    return f"{base.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet",
               encoding: str = "UTF-8") -> DataFrame:
    """Read one raw table with its declared schema.

    ``fmt`` is ``parquet`` (the default), ``csv`` (gzip, with a header
    row; ``encoding`` may be e.g. ``ISO-8859-15``, which needs
    ``spark.sql.legacy.javaCharsets=true`` as set by
    :func:`reelmart.session.build_session`) or ``json``.  Malformed CSV or
    JSON rows fail the read.
    """
    schema = schema_of(name)
    path = table_path(base, name, fmt)
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return (reader.option("header", True).option("encoding", encoding)
                .option("mode", "FAILFAST").csv(path))
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    raise ValueError(f"unknown format {fmt!r}")


def load_tables(spark: SparkSession, base: str, fmt: str = "parquet",
                names: Iterable[str] | None = None) -> Tables:
    """Lazily read the raw tables found under ``base`` into a :class:`Tables` bundle."""
    wanted = tuple(names) if names is not None else RAW_TABLES
    return Tables({name: read_table(spark, base, name, fmt) for name in wanted})


def _same_type(stored: DataType, declared: DataType) -> bool:
    if isinstance(stored, StructType) and isinstance(declared, StructType):
        if [f.name for f in stored.fields] != [f.name for f in declared.fields]:
            return False
        return all(_same_type(a.dataType, b.dataType)
                   for a, b in zip(stored.fields, declared.fields))
    return stored.simpleString() == declared.simpleString()


def check_schema(stored: StructType, declared: StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` unless names and types agree (nullability aside)."""
    stored_cols = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        have = stored_cols.get(field.name)
        if have is None:
            problems.append(f"missing column {field.name}")
        elif not _same_type(have, field.dataType):
            problems.append(f"{field.name}: stored {have.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    extra = sorted(set(stored_cols) - {f.name for f in declared.fields})
    if extra:
        problems.append(f"undeclared columns {extra}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def load_checked_tables(spark: SparkSession, base: str,
                        names: Iterable[str] | None = None) -> Tables:
    """Read Parquet tables after checking each file's schema against its declaration.

    Only the Parquet footers are read for the check; a mismatch fails the
    job instead of being cast silently.
    """
    wanted = tuple(names) if names is not None else RAW_TABLES
    frames = {}
    for name in wanted:
        path = table_path(base, name)
        check_schema(spark.read.parquet(path).schema, schema_of(name), name)
        frames[name] = spark.read.schema(schema_of(name)).parquet(path)
    return Tables(frames)


def load_raw_tables(spark: SparkSession, base: str,
                    names: Iterable[str] | None = None) -> DataFrame:
    """Load every raw table with its declared schema and count its rows.

    Returns ``table string, rows bigint, columns int``: one row per table,
    counting every row read (repeats and rows with NULLs included).  The
    counts are one job: a global count per table, unioned.
    """
    tables = load_checked_tables(spark, base, names)
    parts = []
    for name, df in tables.items():
        parts.append(df.groupBy().agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table"), F.col("rows"),
                             F.lit(len(schema_of(name).fields)).cast("int").alias("columns")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
