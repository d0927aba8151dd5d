"""The corpus jobs over a data folder with the tables ``documents``, ``benchmark``, ``labels``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinirank.llm import (
    exact_copies, languages, lexical_search, line_chunks, line_quality, near_copies, neighbours, packing, pieces, resampling, secrets, toxicity, url_rules,
)

#: Which sites pages may come from: verdict, host with its subdomains, and start of the path.
SITE_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed fold of every document, by which rows are held out from learning."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds; ``held_out`` marks the fourth."""
    docs = _table(spark, folder, "documents")
    model = languages.fit_languages(docs.filter(_fold(4) != 2))
    found = languages.identify_languages(docs, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "languages")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as subword pieces, and decoded again."""
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_pieces(_table(spark, folder, "documents"), model)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page's URL is allowed, and by which rule."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), SITE_RULES)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold passwords, keys and tokens."""
    return secrets.scan_secrets(_table(spark, folder, "documents"))


def document_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that occur elsewhere."""
    return line_chunks.remove_repeated_chunks(_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four of five folds; ``held_out`` marks the fifth."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = line_quality.fit_quality(docs, labels.filter(_fold(5) != 0))
    scored = line_quality.score_quality(docs, model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted", "good_lines")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their four-word shingles."""
    return near_copies.group_near_copies(_table(spark, folder, "documents"), words=4, percent=85)


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts but for white space, and the one of each that stays."""
    return exact_copies.group_exact_copies(_table(spark, folder, "documents"))


def resembling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents with twenty words or more, drawn to resemble the benchmark's texts."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return lexical_search.search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from two of three folds; ``held_out`` marks the third."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(_fold(3) != 1))
    return toxicity.score_toxicity(docs, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")
