"""From raw documents to a token store for training, in five stages.

Each stage takes (spark, docs, tables) and returns a frame; ``run`` writes it to
the shared folder and hands the reread copy to the next stage. All stages but the
last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.benchmark_leaks import find_leaks
from arrears.llm.jobs import END_ID, GOOD_QUALITY, held_out, table, tokenizer_path
from arrears.llm.near_copies import near_copies
from arrears.llm.quality import learn_quality, score_quality
from arrears.llm.source_mix import mix_documents
from arrears.llm.staging import match_ids, staged
from arrears.llm.token_store import read_documents, write_token_store
from arrears.session import join_path, new_run_folder


def row_key(docs: DataFrame) -> Column:
    """What tells the documents apart: doc_id, or a hash of id and text if ids are missing or repeated."""
    unclear = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    return F.col("doc_id") if unclear.isEmpty() else F.xxhash64("doc_id", "text")


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality model, learned from the labelled ones among them, does not reject.

    Null and empty texts are judged too. Without a labelled document all stay.
    """
    model = learn_quality(docs, table(spark, tables, "labels").where(~held_out()))
    if model is None:
        return docs
    return score_quality(docs, model).where(F.col("quality_score") >= GOOD_QUALITY).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest key; of rows with the same id and text, one.

    Documents without words are no copies of each other.
    """
    key = row_key(docs)
    groups = staged(near_copies(docs.select(key.alias("doc_id"), "text")), "near-copy-groups")
    kept = match_ids(docs, groups.where("doc_id <> component_id"), "left_anti", key)
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.isEmpty():
        once = match_ids(kept, repeated, "left_semi", key).dropDuplicates(["doc_id", "text"])
        kept = match_ids(kept, repeated, "left_anti", key).unionByName(once)
    return kept


def drop_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item, those without an id or text included."""
    key = row_key(docs)
    leaks = find_leaks(docs.select(key.alias("doc_id"), "text"), table(spark, tables, "benchmark"))
    return match_ids(docs, leaks, "left_anti", key)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document as often as its source's target asks for."""
    return mix_documents(docs)


def store(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Write the token store and list its documents, read from its files."""
    path = join_path(new_run_folder(spark, "training-tokens"), "store")
    write_token_store(docs, path, tokenizer_path(None, "word_bpe_49k.json"), END_ID, words_apart=True)
    return read_documents(spark, path)


STAGES = [("quality", keep_good), ("near copies", keep_one_of_each), ("benchmark leaks", drop_leaks), ("source mix", mix),
          ("token store", store)]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in ``tables``; returns the token store's documents."""
    docs = table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), f"corpus-{name.replace(' ', '-')}")
    return docs
