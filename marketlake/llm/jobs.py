"""Jobs over the tables of a folder: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (bpe, language_model, minhash, mixing, packing, page_text, resampling, simhash, token_files,
                            toxicity, vector_codes, vector_search, warc)
from marketlake.session import new_work_dir
from marketlake.sources import Tables


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give digests of the ids and of the decoded text."""
    docs = Tables(spark, tables_dir).read("documents")
    return bpe.encode_texts(docs, tokenizer_path("byte_bpe_50k.json"), decode=True).select(
        "doc_id", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"))


def token_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token-id files, read them back, and give each document's place and checksum."""
    path = f"{new_work_dir(spark, 'tokens')}/blocks"
    token_files.write_token_table(Tables(spark, tables_dir).read("documents"), tokenizer_path("word_bpe_49k.json"), path,
                                  end_id=2)
    return token_files.read_token_table(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mixture of the sources by the square root of their size."""
    docs = Tables(spark, tables_dir).read("documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "source", "mix_weight", "mix_slot", "mix_offset")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under an n-gram model that leaves one fold out of training."""
    docs = Tables(spark, tables_dir).read("documents")
    return language_model.score_documents(docs, new_work_dir(spark, "language-model"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(Tables(spark, tables_dir).read("documents"), new_work_dir(spark, "simhash"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth vector id."""
    vectors = Tables(spark, tables_dir).read("embeddings")
    return vector_search.top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), new_work_dir(spark, "top-k"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and list the capture history."""
    work = new_work_dir(spark, "warc")
    warc.write_archives(Tables(spark, tables_dir).read("pages"), f"{work}/archives")
    return warc.read_capture_history(spark, f"{work}/archives", work).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "timestamp")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_pages(Tables(spark, tables_dir).read("pages"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MinHash fingerprints of every document and of an edited copy, and how alike they are."""
    found = minhash.compare_edits(Tables(spark, tables_dir).read("documents"), new_work_dir(spark, "minhash"))
    return found.select("doc_id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
                        minhash.as_hex(F.col("fingerprint")).alias("fingerprint"),
                        minhash.as_hex(F.col("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labelled ones outside one fold."""
    tables = Tables(spark, tables_dir)
    docs = tables.read("documents")
    scored = toxicity.score_documents(docs, toxicity.train(docs, tables.read("labels")))
    return scored.select("doc_id", toxicity.in_fold(F.col("doc_id"), 3, 1).alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "toxic_sentences")


def target_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the documents by how much their wording resembles the benchmark's."""
    tables = Tables(spark, tables_dir)
    return resampling.resample(tables.read("documents"), tables.read("benchmark"), new_work_dir(spark, "resample"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in training sequences of 4,096 tokens."""
    docs = Tables(spark, tables_dir).read("documents")
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), new_work_dir(spark, "packing"), end_id=1)


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short codes of all vectors, with the distance that they leave."""
    return vector_codes.encode_vectors(Tables(spark, tables_dir).read("embeddings"), new_work_dir(spark, "vector-codes"))
