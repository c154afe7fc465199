"""Corpus job entry points. Each takes a SparkSession and the location of its Parquet inputs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from stationlab.llm.boosting import Forest
from stationlab.llm.decontamination import measure_contamination
from stationlab.llm.extraction import extract_articles
from stationlab.llm.fingerprints import fingerprint_texts
from stationlab.llm.index import PositionalIndex
from stationlab.llm.likelihood import fit_language_model, score_documents
from stationlab.llm.lines import deduplicate_lines
from stationlab.llm.near_duplicates import assign_duplicate_classes
from stationlab.llm.pieces import PieceModel
from stationlab.llm.quality import fit_quality, score_quality
from stationlab.llm.sharding import write_shards
from stationlab.llm.substrings import remove_repeated_spans
from stationlab.llm.tokenization import encode
from stationlab.session import new_scratch_path
from stationlab.sources.tables import DataLocation, resolve_table_path

PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data: DataLocation, name: str) -> DataFrame:
    """Read all columns of the Parquet table ``name``."""
    return spark.read.parquet(resolve_table_path(spark, data, name))


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece model from ``path`` (default: ``PIECE_MODEL`` in ``$TOKENIZER_DIR``)."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a model file, or set TOKENIZER_DIR to the folder of {PIECE_MODEL}."
        )
    return PieceModel.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def is_held_out() -> Column:
    """Return a predicate matching the third of documents held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_quality_model(spark: SparkSession, data: DataLocation) -> Forest:
    """Train the quality classifier on ``documents``, excluding held-out ``labels``."""
    train_labels = read_table(spark, data, "labels").filter(~is_held_out())
    return fit_quality(read_table(spark, data, "documents"), train_labels)


def piece_encoding(
    spark: SparkSession,
    data: DataLocation,
    model_path: str | None = None,
    n_best: int = 4,
) -> DataFrame:
    """Compute each document's ``n_best`` SentencePiece segmentations and decode the best one."""
    return encode(
        read_table(spark, data, "documents"), load_piece_model(model_path), n_best
    )


def html_extraction(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Extract article text from ``pages``, stripping menus, ads, comments and markup."""
    return extract_articles(read_table(spark, data, "pages"))


def quality_scores(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    scores = score_quality(
        read_table(spark, data, "documents"), train_quality_model(spark, data)
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def document_shards(
    spark: SparkSession, data: DataLocation, shards: int = 64, output: str | None = None
) -> DataFrame:
    """Write documents to consistently assigned shards and return each document's location."""
    output_dir = output or new_scratch_path(spark, "shards")
    sharded_docs = write_shards(
        read_table(spark, data, "documents"), output_dir, shards
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return sharded_docs.select("doc_id", "shard", "slot", n_bytes.alias("n_bytes"))


def language_scores(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Train a masked language model on all documents, and score each one with it."""
    docs = read_table(spark, data, "documents")
    return score_documents(docs, fit_language_model(docs))


def benchmark_contamination(
    spark: SparkSession,
    data: DataLocation,
    window: int = 13,
    index_folder: str | None = None,
) -> DataFrame:
    """Index the documents and measure each one's word n-gram overlap with ``benchmark``."""
    index = PositionalIndex.build(read_table(spark, data, "documents"), index_folder)
    return measure_contamination(
        index, read_table(spark, data, "benchmark"), window
    ).select(
        "document.doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def substring_dedup(
    spark: SparkSession, data: DataLocation, min_words: int = 35
) -> DataFrame:
    """Remove all repeated spans of at least ``min_words`` words and hash the remaining text."""
    deduped = remove_repeated_spans(read_table(spark, data, "documents"), min_words)
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def near_dedup(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    return assign_duplicate_classes(read_table(spark, data, "documents"))


def line_dedup(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Remove exact and near-duplicate lines across documents, keeping the first occurrence."""
    return deduplicate_lines(read_table(spark, data, "documents"))


def document_fingerprints(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each document's length and fingerprint."""
    return fingerprint_texts(read_table(spark, data, "documents"))
