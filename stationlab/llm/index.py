"""A persisted positional inverted index with phrase and proximity search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationlab.llm.batches import (
    Batches,
    Columns,
    broadcast,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    slice_batches,
)
from stationlab.llm.documents import document_key, text_or_empty
from stationlab.llm.postings import Phrases, Postings, build_inverted_index, split_terms
from stationlab.session import checkpoint_and_measure, new_scratch_path

SEGMENT_WORDS = 1_500_000
SEGMENT_DOCUMENTS = 50_000
# Approximate text size of each block of benchmark items. Each block is collected and broadcast.
BLOCK_BYTES = 4 * 2**20

# Sentinel term for the row that lists a segment's documents. Real terms are never empty.
DIRECTORY_TERM = ""
INDEX_SCHEMA = """
    segment long, term string, positions binary,
    documents array<struct<document struct<doc_id long, text_hash long>, n_words long>>
"""
MATCHES_SCHEMA = (
    "document struct<doc_id long, text_hash long>, item_id string, start int, end int"
)


@dataclass(frozen=True)
class PositionalIndex:
    """An index of every word position in a corpus, stored as a Parquet table in ``folder``.

    The index is partitioned by document: each segment holds the complete postings for a few
    megabytes of text. This avoids a shuffle at build time and keeps posting lists short, even for
    the most frequent terms.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def build(cls, docs: DataFrame, folder: str | None = None) -> PositionalIndex:
        """Index ``docs`` into a new directory, by default under the shared scratch directory."""
        index = cls(
            docs.sparkSession, folder or new_scratch_path(docs.sparkSession, "postings")
        )
        texts = docs.select(
            document_key().alias("document"), text_or_empty().alias("text")
        )
        map_batches(texts, _build_index_rows, INDEX_SCHEMA).write.parquet(index.folder)
        return index

    def documents(self) -> DataFrame:
        """Return the ``document`` key and ``n_words`` of every indexed row."""
        return self._table().select(inline("documents"))

    def search(self, items: DataFrame, window: int = 13, slop: int = 0) -> DataFrame:
        """Find every occurrence of ``window`` consecutive words from each item's ``text``.

        Shorter items are matched as a single phrase, and items with no words never match. ``slop``
        is the number of extra words allowed within a match. The result contains the ``document``
        key, ``item_id`` as a string, and zero-based ``start`` and exclusive ``end`` word offsets.
        Only postings for the query terms are shuffled, once per block of items.
        """
        if window < 1 or slop < 0:
            raise ValueError(
                "A window needs at least one word, and the slop cannot be negative."
            )
        items = items.select(
            col("item_id").cast("string"), text_or_empty().alias("text")
        ).distinct()
        items, total_bytes = checkpoint_and_measure(
            items, F.sum(octet_length("text") + 16)
        )
        n_blocks = max(math.ceil(total_bytes / BLOCK_BYTES), 1)
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        item_blocks = (items.where(block_id == i).toArrow() for i in range(n_blocks))
        block_matches = (self._search(block, window, slop) for block in item_blocks)
        return reduce(DataFrame.union, block_matches)

    def _search(self, items: pa.Table, window: int, slop: int) -> DataFrame:
        phrases = Phrases.windows(
            *(column.combine_chunks() for column in items.columns), window
        )
        phrases_bc = broadcast(self.spark, phrases)
        schema = to_arrow_schema(StructType.fromDDL(MATCHES_SCHEMA))

        def search_segment(segment: pa.Table) -> pa.Table:
            query_terms, phrase_rows, item_ids = phrases_bc.value
            _, terms, positions, directory = (
                column.combine_chunks() for column in segment.columns
            )
            documents, n_words = directory.flatten().flatten()
            postings = Postings(
                query_terms, terms, positions, lengths_to_offsets(n_words.to_numpy())
            )
            matches = [
                pa.record_batch(
                    [documents.take(doc_idx), item_ids.take(phrase_idx), *span],
                    schema=schema,
                )
                for phrase_idx, doc_idx, *span in postings.search(phrase_rows, slop)
            ]
            return pa.Table.from_batches(matches, schema)

        terms = pa.concat_arrays(
            [phrases.terms.cast(pa.string()), pa.array([DIRECTORY_TERM])]
        )
        terms = F.broadcast(self.spark.createDataFrame(pa.table({"term": terms})))
        filtered_index = (
            self._table().join(terms, "term", "left_semi").select(self._table().columns)
        )
        return filtered_index.groupBy("segment").applyInArrow(
            search_segment, MATCHES_SCHEMA
        )

    def _table(self) -> DataFrame:
        return self.spark.read.schema(INDEX_SCHEMA).parquet(self.folder)


def _build_index_rows(batches: Batches) -> Iterator[Columns]:
    """Yield the index rows for one partition of documents."""
    first_segment_id = TaskContext.get().partitionId() << 24
    for segment_id, (documents, words) in enumerate(
        _iter_segments(batches), first_segment_id
    ):
        yield [segment_id], [DIRECTORY_TERM], [None], to_list_array(
            documents, [0, len(documents)]
        )
        terms, positions = build_inverted_index(words)
        yield np.full(len(terms), segment_id), terms, positions, pa.nulls(len(terms))


def _iter_segments(batches: Batches) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield the document directory and concatenated words of each segment."""
    documents, words = [], []
    for batch in slice_batches(batches):
        terms = split_terms(batch["text"])
        fields = [batch["document"], terms.counts()]
        documents.append(pc.make_struct(*fields, field_names=["document", "n_words"]))
        words.append(terms.strings())
        if (
            sum(map(len, words)) >= SEGMENT_WORDS
            or sum(map(len, documents)) >= SEGMENT_DOCUMENTS
        ):
            yield pa.concat_arrays(documents), pa.concat_arrays(words)
            documents, words = [], []
    if documents:
        yield pa.concat_arrays(documents), pa.concat_arrays(words)
