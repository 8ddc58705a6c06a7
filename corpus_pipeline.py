"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, with the columns of ``docs``; the last returns training sequences.
``run`` writes each stage's result to shared storage before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm import contamination, near_duplicates, packing, personal_data, quality
from reelmart.session import bound_batches, materialize


def _numbered(docs: DataFrame) -> DataFrame:
    """Each document under ``doc`` and its number under ``row``, written so that the numbers stay.

    Ids may be null or repeated, so stages choose documents by these numbers.
    """
    return materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "corpus/rows")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``row`` is not among ``dropped``.

    These numbers are written first: Spark then knows their size, and moves the texts only if they are many.
    """
    return rows.join(materialize(dropped.select("row").distinct(), "corpus/dropped"), "row", "left_anti").select("doc.*")


def accept_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that read like trusted text of their language, each judged alone."""
    bound_batches(spark)
    rows = _numbered(docs)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    judged = quality.judge_quality(rows.select("row", "doc.doc_id", "doc.text", "doc.lang"), labels, row="row")
    return _without(rows, judged.where("NOT coalesce(accepted, false)"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles.

    It is the one with the smallest id; one without an id stays only if none has one.
    """
    bound_batches(spark)
    rows = _numbered(docs)
    found = near_duplicates.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    ids = rows.select("row", F.col("doc.doc_id").alias("id"))
    first = (found.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row").groupBy("component_id")
             .agg(F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "row")).alias("first")).select("first.row"))
    return _without(rows, rows.select("row").join(first, "row", "left_anti"))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without test items of the benchmark."""
    bound_batches(spark)
    rows = _numbered(docs)
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = contamination.find_items(rows.select(F.col("row").alias("doc_id"), "doc.text"), items)
    return _without(rows, found.select(F.col("doc_id").alias("row")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    bound_batches(spark)
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as training sequences whose lengths are powers of two."""
    bound_batches(spark)
    return packing.pack(docs)


STAGES = [
    ("quality classifier", accept_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
