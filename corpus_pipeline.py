"""From raw documents to training tokens, in stages that each read what the one before wrote.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the last return the columns
of `docs`. `run` applies them to the `documents` table (doc_id, text, lang, source, n_chars).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscope.llm import byte_bpe, languages, line_windows, near_duplicates, source_mixing
from equiscope.llm.jobs import vocabulary_file
from equiscope.llm.storage import stored


def with_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with letters, with the predicted language where `lang` is null; null texts go.

    If no document has a language, there is none to learn, and `lang` stays null.
    """
    written = docs.filter(F.col("text").rlike(r"\p{L}"))
    found = languages.with_language(written, languages.fit_on(docs), language="__found", score="__score")
    known = F.nullif(F.col("__found"), F.lit(languages.UNDETERMINED))
    return found.withColumn("lang", F.coalesce("lang", known)).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; a document that has nothing else goes."""
    found = line_windows.without_repeated_passages(docs, removed="__removed")
    rest = found.filter((F.col("__removed") == 0) | (F.btrim("text") != ""))
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.when(F.col("__removed") == 0, F.col("n_chars")).otherwise(F.length("text"))
                               .cast(docs.schema["n_chars"].dataType))
    return rest.select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; copies are repeated rows.

    Null sources are a source of their own. Documents without words have no size and are never taken. Rows that repeat
    an id and its text share its copies. Further columns stay.
    """
    return source_mixing.mixture(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's token ids, and whether they decode to its text: doc_id, source, lang, n_tokens, token_ids, intact.

    A null text counts as empty and has no tokens. Repeated rows stay repeated; further columns go.
    """
    found = byte_bpe.with_token_ids(docs, vocabulary_file("byte_bpe_50k.tiktoken"), decoded="decoded")
    return found.select("doc_id", "source", "lang", F.size("token_ids").alias("n_tokens"), "token_ids",
                        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("intact"))


STAGES = [
    ("language", with_known_language),
    ("repeated passages", without_repeated_passages),
    ("near duplicates", without_near_duplicates),
    ("mix of sources", mixed),
    ("tokens", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training tokens of the `documents` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
