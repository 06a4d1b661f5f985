"""One function for each job over the text tables, taking (spark, tables_dir) and returning a DataFrame.

The tables are `documents` (doc_id, text, lang, source), `pages` (page_id, url, html) and `embeddings`
(vec_id, embedding). Vocabulary files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscope.llm import (
    byte_bpe,
    html_text,
    infilling,
    languages,
    licences,
    line_windows,
    near_duplicates,
    signature_trees,
    source_mixing,
    token_counts,
    vector_index,
)

#: Tokens that fit into one training window.
CONTEXT_TOKENS = 1024


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest rows to each row whose vec_id is divisible by 100: query_id, rank, vec_id, score (distance)."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_index.nearest(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    pages = html_text.with_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds one window: doc_id, n_bytes, n_tokens, over_limit."""
    docs = token_counts.with_token_counts(_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                          vocabulary_file("byte_bpe_50k.json"))
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                       (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles: doc_id, n_shingles, component_id, kept."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), words=4, similarity=0.8)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document the weighted mix of sources takes: doc_id, size, source_size, target, taken, in words."""
    return (source_mixing.mixed(_table(spark, tables_dir, "documents"))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "copies"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that occurred before: doc_id, text, n_removed (lines, or parts of long ones)."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_windows.without_repeated_passages(docs)


def in_holdout(doc_id: Column) -> Column:
    """A fifth of the documents, told by their id, from which no model learns."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those outside the holdout: doc_id, held_out, lang_pred, score."""
    docs = _table(spark, tables_dir, "documents")
    model = languages.fit_on(docs.filter(~in_holdout(F.col("doc_id"))))
    return (languages.with_language(docs.select("doc_id", "text"), model)
            .select("doc_id", in_holdout(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence statement in the documents: doc_id, paragraph, family, score, statement."""
    return licences.licence_statements(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: doc_id, n_tokens, and SHA-256 of the ids and of the decoded bytes."""
    ranks = vocabulary_file("byte_bpe_50k.tiktoken")
    docs = byte_bpe.with_token_ids(_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks, decoded="decoded")
    spelled = F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary")
    return docs.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(spelled, 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shingle_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents joined by 80% of common five-word shingles: doc_id, n_shingles, component_id."""
    return signature_trees.linked_texts(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and restored: doc_id, the cut, and SHA-256 of both texts."""
    docs = infilling.rearranged(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    return docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars", sha(F.col("output")).alias("output_sha256"),
                       sha(infilling.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
