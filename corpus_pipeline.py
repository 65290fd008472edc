"""From raw documents to token ids: filter, remove copies and leaks, mix, encode.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, data_dir)``,
where ``docs`` is what the step before has kept, and returns documents with the
same columns; the last one writes the token file and describes its documents.
The first step numbers the rows in ``row_key``, by which later ones remove rows:
document ids can be missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import benchmark_leaks
from tidemark.llm.mixing import mix_sources
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.quality_ledger import CURRENT_POLICY, POLICIES, fails, ledger
from tidemark.llm.token_files import token_digests, tokenizer_document, write_token_file
from tidemark.session import Workspace, work_dir
from tidemark.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a rule of the current quality policy.

    The ledger is stored beside the documents, so the policy reads stored bits.
    """
    keyed = docs.withColumn("row_key", F.monotonically_increasing_id())
    rows = keyed.select("doc_id", "text", F.struct(*keyed.columns).alias("document"))
    stored = Workspace(spark, "quality").store(
        ledger(rows, carried=("document",)).select("document", "failed_rules"), "ledger")
    return stored.filter(~fails(POLICIES[CURRENT_POLICY])).select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id of each group of near duplicates; no id comes last."""
    groups = near_duplicates(docs, id_column="row_key").select("row_key", "component_id")
    kept = groups.join(docs.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    return docs.join(kept.select("first.row_key"), "row_key", "left_semi")


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat an item of the benchmark."""
    leaks = benchmark_leaks(docs.select(F.col("row_key").alias("doc_id"), "text"),
                            read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    taken = mix_sources(docs.select(F.col("row_key").alias("doc_id"), "text", "source")).filter(
        "copies > 0").select(F.col("doc_id").alias("row_key"),
                             F.col("copies").cast("int").alias("taken_times"))
    return docs.join(taken, "row_key").select(
        *(docs[c] for c in docs.columns), F.explode(F.array_repeat(F.lit(0), F.col(
            "taken_times"))).alias("taken_copy")).drop("taken_copy", "row_key")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents' token ids and return what reading the file back gives."""
    path = f"{work_dir(spark, 'token-ids')}/corpus"
    write_token_file(docs, path, tokenizer_document())
    return token_digests(spark, path)


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark", remove_benchmark_items),
    ("mix", mix_to_weights),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is stored before the next reads it."""
    space = Workspace(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = space.store(stage(spark, docs, data_dir), f"stage-{i}")
        if i:
            space.drop(f"stage-{i - 1}")
    return docs
