"""Corpus jobs over a folder of tables: each reads whole tables and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.decontaminate import find_contamination
from tablewright.llm.html_extract import main_texts, train_page_model
from tablewright.llm.language_id import identify_languages, in_fold, train_language_model
from tablewright.llm.line_dedup import remove_repeated_lines
from tablewright.llm.mixing import mix_sources
from tablewright.llm.near_dedup import near_duplicate_groups
from tablewright.llm.passage_dedup import remove_repeated_passages
from tablewright.llm.token_counts import count_tokens, tokenizer_file
from tablewright.llm.topk_search import top_inner_products
from tablewright.llm.toxicity import score_toxicity, train_toxicity_model
from tablewright.llm.vector_codes import compress_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 80 % of their distinct 4-word shingles."""
    return near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=4)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens and mark those that exceed a context of 2,048."""
    return count_tokens(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of three or more lines that an earlier document already holds."""
    return remove_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a training mix that uses every document, small sources up to four times."""
    return mix_sources(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 highest inner products for every hundredth embedding, exactly."""
    return top_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, learning from two of three folds."""
    documents, held_out = _table(spark, folder, "documents"), in_fold(F.col("doc_id"), 3, 1)
    found = identify_languages(documents, train_language_model(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, learning from three of four folds of the labels."""
    documents, held_out = _table(spark, folder, "documents"), in_fold(F.col("doc_id"), 4, 2)
    model = train_toxicity_model(documents, _table(spark, folder, "labels").where(~held_out))
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items that documents contain."""
    return find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = _table(spark, folder, "pages")
    return main_texts(pages, train_page_model(pages))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove runs of 13 or more words that an earlier document holds; gives a digest of what is left."""
    left = remove_repeated_passages(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compress every embedding to eight codebook entries."""
    return compress_vectors(_table(spark, folder, "embeddings"))
