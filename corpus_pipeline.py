"""From raw documents to tokens: drop toxic texts, keep one of each group of near duplicates, mix the
sources to their target weights, and encode what is left.

Each stage takes (spark, docs, tables_dir). ``run`` writes every stage's result as Parquet and reads it
back for the next, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import bpe, mixing, simhash, toxicity
from marketlake.session import new_work_dir
from marketlake.sources import Tables

MIX_ORDER = ["mix_slot", "mix_offset"]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject."""
    return toxicity.keep_clean(docs, toxicity.train(docs, Tables(spark, tables_dir).read("labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest id, or any if none has an id.

    Rows are told apart by a number of their own, as ids may repeat or be missing.
    """
    work = new_work_dir(spark, "pipeline-simhash")
    docs.withColumn("row_no", F.monotonically_increasing_id()).write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    groups = simhash.near_duplicates(rows, work, id_column="row_no").join(rows.select("row_no", "doc_id"), "row_no")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_no"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.row_no")
    return rows.join(kept, "row_no", "left_semi").drop("row_no")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their place in the mixture, which is the order of mix_slot and mix_offset."""
    return mixing.mix_sources(docs).drop("mix_weight")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, with its place in the mixture."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_texts(docs, path, keep=MIX_ORDER).withColumn("n_tokens", F.floor(F.octet_length("token_ids") / 4))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_to_weights),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result.

    Sort it by ``mix_slot`` and ``mix_offset`` to get the documents in the order of the mixture.
    """
    work = new_work_dir(spark, "pipeline")
    docs = Tables(spark, tables_dir).read("documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
