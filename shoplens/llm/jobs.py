"""Corpus operators with production settings, applied to the tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import (collocations, decontamination, exact_dedup, language_id, license_scan, line_dedup, ngram_join,
                          packing, personal_data, repeated_text, resampling, token_counts, warc)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def vocabulary() -> str:
    """The tokenizer file used by the jobs, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that learns from four fifths of them."""
    docs = read(spark, folder, "documents")
    return language_id.identify(docs, language_id.train(language_id.learnable(docs)))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    docs = read(spark, folder, "documents")
    return personal_data.find_personal_data(docs, personal_data.train(docs))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word runs."""
    return ngram_join.link_near_duplicates(read(spark, folder, "documents"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and whether it exceeds 2048 tokens."""
    return token_counts.count_tokens(read(spark, folder, "documents"), vocabulary())


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack(packing.token_pieces(read(spark, folder, "documents"), vocabulary()))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return license_scan.scan_licenses(read(spark, folder, "documents"))


def drop_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every web page without the lines that its site repeats."""
    return line_dedup.drop_boilerplate(read(spark, folder, "pages"))


def find_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are the same but for white space, and the one that stays."""
    return exact_dedup.find_duplicates(read(spark, folder, "documents"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat ten words in a row of a benchmark item."""
    found = decontamination.find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.drop("text_hash")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages written as WARC archives and read back."""
    return warc.archive_round_trip(read(spark, folder, "pages"))


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the passages of 50 bytes or more that earlier ones hold."""
    return repeated_text.remove_repeats(read(spark, folder, "documents")).drop("spans")


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words look like those of the benchmark."""
    return resampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The most closely bound phrases of every language."""
    return collocations.collocations(read(spark, folder, "documents"))
