"""The corpus jobs: each applies one operator to a folder of tables with its production settings.

Every job takes (spark, tables), where ``tables`` is a folder of Parquet tables:
documents (doc_id, text, lang, source), labels (doc_id, quality), pages (page_id,
url, html), embeddings (vec_id, embedding) and benchmark (item_id, text). Jobs
that count or encode tokens take the folder of tokenizer files as
``tokenizers``; it defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.benchmark_leaks import find_leaks
from arrears.llm.filter_audit import audit_filters, mark_repeats, text_failures, text_print
from arrears.llm.lexical_search import search_documents
from arrears.llm.licences import find_licences
from arrears.llm.near_copies import near_copies
from arrears.llm.page_text import extract_pages
from arrears.llm.quality import learn_quality, score_quality
from arrears.llm.secrets import scan_secrets
from arrears.llm.shards import measure_records, read_map, shard_records, store_map
from arrears.llm.source_mix import mix_plan
from arrears.llm.staging import staged
from arrears.llm.token_counts import count_tokens
from arrears.llm.token_store import read_documents, write_token_store
from arrears.llm.top_k import top_k
from arrears.session import join_path, new_run_folder

GOOD_QUALITY = 0.7
TOKEN_LIMIT = 512
SHARDS = 24
END_ID = 1


# The folder that holds the package; local workers import it from there, wherever the program was started.
PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    spark.sparkContext.environment.setdefault("PYTHONPATH", PACKAGE_ROOT)
    return spark.read.parquet(join_path(tables, f"{name}.parquet"))


def tokenizer_path(tokenizers: str | None, name: str) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def held_out() -> F.Column:
    """One in four documents, by a checksum of its id, whose labels are kept for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def store_tokens(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents to a new token store and list what its files hold, per document."""
    path = new_run_folder(spark, "token-store")
    write_token_store(table(spark, tables, "documents"), path, tokenizer_path(tokenizers, "word_bpe_49k.json"), END_ID,
                      words_apart=True)
    return read_documents(spark, path)


def rate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    documents = table(spark, tables, "documents").select("doc_id", "text")
    model = learn_quality(documents, table(spark, tables, "labels").where(~held_out()))
    return score_quality(documents, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth vector."""
    return top_k(table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    pages = extract_pages(table(spark, tables, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def leaked_items(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return find_leaks(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def licence_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that documents name, with the line or paragraph that does so."""
    return find_licences(table(spark, tables, "documents"))


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    plan = mix_plan(table(spark, tables, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copies(table(spark, tables, "documents"))


def document_tokens(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 512 tokens."""
    counts = count_tokens(table(spark, tables, "documents"), tokenizer_path(tokenizers, "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts per kind, a digest of the pattern matches, and all spans as text."""
    def count(kind: str) -> F.Column:
        return F.size(F.filter("findings", lambda f: f.kind == kind)).cast("long")

    def listed(findings: F.Column) -> F.Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")

    base = F.filter("findings", lambda f: f.kind != "novel")
    return scan_secrets(table(spark, tables, "documents")).select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))


def best_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return search_documents(table(spark, tables, "documents"), table(spark, tables, "benchmark"), k=10)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard of every document and its place there, by a newly stored slot map that evens out bytes."""
    records = staged(measure_records(table(spark, tables, "documents")), "record-sizes")
    maps = new_run_folder(spark, "shard-maps")
    version = store_map(records, maps, SHARDS)
    return shard_records(records, read_map(spark, maps, version)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five text filters remove from each source in every order, and how many good and toxic documents that costs.

    A: short, B: repetitive, C: many capitals, D: symbols of markup, E: a repeated text.
    """
    documents = table(spark, tables, "documents")
    signs = dict(zip("ABCD", text_failures(F.col("text")).values()))
    marked = staged(documents.select("doc_id", "source", text_print(F.col("text")).alias("text_print"),
                                     *(condition.alias(name) for name, condition in signs.items())), "filter-marks")
    labels = table(spark, tables, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_filters(mark_repeats(marked).join(labels, "doc_id", "left"),
                         {name: F.col(name) for name in signs} | {"E": F.col("repeated")},
                         F.coalesce("source", F.lit("")), {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
