"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Each stage takes the session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last stage preserve arbitrary input
columns, including nulls. Null text is treated as empty, text is never truncated, and empty input
yields empty output. Duplicate rows are treated identically until the near-duplicate stage keeps
one. Ties between documents are broken by lowest id, nulls first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, lit

from stationlab.llm import jobs
from stationlab.llm.decontamination import remove_contaminated
from stationlab.llm.lines import remove_repeated_lines
from stationlab.llm.near_duplicates import remove_near_duplicates
from stationlab.llm.quality import remove_low_quality
from stationlab.llm.tokenization import encode
from stationlab.session import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents."""
    return remove_low_quality(docs, jobs.train_quality_model(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines (keep first), drop blank documents, and recompute ``n_chars``."""
    deduplicated = remove_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", coalesce(length("text"), lit(0)).cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the words."""
    return remove_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids, and check that they decode to its text."""
    return encode(docs, jobs.load_piece_model())


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``, each writing a Parquet table that the next one reads.

    Tables are written to ``<output>/<stage name>``. ``output`` should be a new directory and
    defaults to a path in the shared scratch directory.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
