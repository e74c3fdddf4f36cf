"""The operators applied to whole tables of a folder, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabstat.llm.collocations import mine_collocations
from tabstat.llm.cover_tree import nearest_vectors
from tabstat.llm.curriculum import plan_mix
from tabstat.llm.language import document_rows, identify_languages, page_rows
from tabstat.llm.ngram_join import similar_components
from tabstat.llm.order_minhash import compare_with_edits
from tabstat.llm.packing import pack_documents
from tabstat.llm.page_text import extract_main_text
from tabstat.llm.secrets import scan_secrets
from tabstat.llm.suffix_tree import score_texts
from tabstat.llm.word_bpe import token_digests
from tabstat.sources.tables import load_table


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(load_table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens."""
    return pack_documents(load_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return scan_secrets(load_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, and whether it is sure enough to keep."""
    return identify_languages(document_rows(load_table(spark, folder, "documents"))).withColumnRenamed("row_id", "doc_id")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page, from its text, markup, address and host."""
    return identify_languages(page_rows(load_table(spark, folder, "pages"))).withColumnRenamed("row_id", "page_id")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a suffix tree of the others."""
    return score_texts(load_table(spark, folder, "documents"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by word 3-grams that overlap by 90 percent or more."""
    return similar_components(load_table(spark, folder, "documents"))


def curriculum_plan(spark: SparkSession, folder: str) -> DataFrame:
    """How often and when training reads every document."""
    return plan_mix(load_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors(load_table(spark, folder, "embeddings"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy."""
    return compare_with_edits(load_table(spark, folder, "documents"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two to four words in every language of the documents."""
    return mine_collocations(load_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of their text."""
    return token_digests(load_table(spark, folder, "documents"))
