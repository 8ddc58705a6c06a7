"""Each preparation step as a job over a folder of tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm import (
    contamination,
    near_duplicates,
    packing,
    personal_data,
    quality,
    secret_scan,
    similar_vectors,
    spelling,
    token_files,
    toxicity,
    url_filter,
    vector_codes,
)
from reelmart.session import materialize, new_output_dir

#: The publisher's own URL rules: host, path, what to do.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _counts(spans: str, kinds: tuple[str, ...]) -> dict:
    return {f"n_{kind}": F.expr(f"cast(size(filter({spans}, s -> s.kind = '{kind}')) AS long)") for kind in kinds}


def judge_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's perplexity under a model of trusted text, and whether it is accepted."""
    return quality.judge_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def find_personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind and the positions of all."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    found = found.select("doc_id", "spans", F.filter("spans", lambda s: s["by"] == "pattern").alias("base"))
    return found.withColumns(_counts("base", personal_data.KINDS)).select(
        "doc_id", *(f"n_{kind}" for kind in personal_data.KINDS),
        F.sha2(secret_scan.written(F.col("base")), 256).alias("base_sha256"),
        secret_scan.written(F.col("spans")).alias("spans"))


def find_secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind and the positions of all."""
    base = ("assign", "access", "hex")
    found, _ = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    return found.withColumns(_counts("spans", base)).select(
        "doc_id", *(f"n_{kind}" for kind in base),
        F.sha2(secret_scan.written(F.col("spans"), base), 256).alias("base_sha256"),
        secret_scan.written(F.col("spans")).alias("spans"))


def filter_urls_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL allowed or blocked, by the rules or the character models."""
    return url_filter.filter_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as training sequences, with a checksum of each one's tokens."""
    return packing.pack(_table(spark, tables_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), size=3, percent=85)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; a quarter of the labels is held out for measuring."""
    def held_out(doc_id: str):
        return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2

    docs = _table(spark, tables_dir, "documents")
    lexicon = toxicity.learn(docs, _table(spark, tables_dir, "labels").where(~held_out("doc_id")))
    return toxicity.score(docs, lexicon).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def link_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors linked by a cosine of at least 0.95, in components."""
    return similar_vectors.link_vectors(_table(spark, tables_dir, "embeddings"), 0.95)


def find_benchmark_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return contamination.find_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def group_spelling_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of the documents with the word that it is most likely a variant of."""
    return spelling.group_variants(_table(spark, tables_dir, "documents"))


def compress_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of four bytes for every vector, its error and that of its label, and a checksum of the codebooks."""
    coded, codebooks = vector_codes.compress(_table(spark, tables_dir, "embeddings"), carry=["label"])
    coded = materialize(coded, "vector_codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    checksum = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))


def write_token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token ids of all documents as binary files and reads them back, with a checksum for each document."""
    path = new_output_dir(spark, "tokens")
    token_files.write_tokens(_table(spark, tables_dir, "documents"), path)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
