"""Near-duplicate detection with Order MinHash (Marçais et al., 2019) and banded alignment."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from stationlab.llm.alignment import has_alignment
from stationlab.llm.batches import is_run_start
from stationlab.llm.classes import find_class_representatives
from stationlab.llm.documents import document_key, join_decisions, text_or_empty
from stationlab.llm.sets import NumberSet
from stationlab.llm.words import (
    GOLDEN_GAMMA,
    mix64,
    hash_ngrams,
    generate_seeds,
    split_words,
)
from stationlab.session import checkpoint

RANKS_PER_BATCH = 2**18


class Kmers(NamedTuple):
    """A document's k-mers, both in text order and as a set labelled by occurrence number."""

    in_order: np.ndarray
    labelled: NumberSet


@dataclass(frozen=True)
class OrderSimilarity:
    """Order-aware Jaccard similarity over k-mers: aligned / (aligned + unaligned).

    A k-mer is ``words`` consecutive lowercased words, split on whitespace; a shorter text is one
    k-mer. Substituting, inserting or deleting words lowers the score, as with plain Jaccard
    similarity. Reordering or repeating passages also lowers it.

    Each of the ``sketches`` samples the ``picks`` lowest-ranked k-mers under its own permutation
    and lists them in text order. Documents that share a sketch are candidate pairs. With the
    defaults, a pair at the threshold becomes a candidate with probability 0.999.
    """

    threshold: float = 0.8
    words: int = 5
    sketches: int = 24
    picks: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.words, self.sketches, self.picks) < 1
        ):
            raise ValueError(
                "The threshold must be in (0, 1], and all sizes at least 1."
            )

    def buckets(self, texts: pa.Array) -> np.ndarray:
        """Return one LSH bucket key per sketch for each text."""
        words = split_words(pc.utf8_lower(texts))
        permutations = generate_seeds(self.sketches)
        hashes = words.hashes()
        signatures = np.zeros((len(texts), self.sketches, self.picks), np.uint64)
        for sketches, (start, end) in zip(
            signatures, pairwise(words.offsets), strict=True
        ):
            self._sketch(self._kmers(hashes[start:end]), permutations, sketches)
        return hash_ngrams(signatures, self.picks)[..., 0] ^ permutations

    def profile(self, text: str) -> Kmers:
        """Extract the k-mers needed to align a text."""
        kmers = self._kmers(split_words(pc.utf8_lower(pa.array([text]))).hashes())
        return Kmers(kmers, NumberSet(_label_occurrences(kmers)))

    def alike(self, left: Kmers, right: Kmers) -> bool:
        """Return whether an alignment meets the threshold, prefiltering on k-mer overlap."""
        if not left.labelled.reaches(right.labelled, self.threshold):
            return False
        total = len(left.in_order) + len(right.in_order)
        min_matches = math.ceil(total * self.threshold / (1 + self.threshold) - 1e-9)
        return has_alignment(left.in_order, right.in_order, min_matches)

    def _kmers(self, word_hashes: np.ndarray) -> np.ndarray:
        return hash_ngrams(word_hashes, min(self.words, len(word_hashes)))

    def _sketch(
        self, kmers: np.ndarray, permutations: np.ndarray, sketches: np.ndarray
    ) -> None:
        """Fill one row of ``sketches`` for each permutation."""
        # Without padding, every k-mer of a very short text is always sampled, so any edit changes
        # all sketches. Shared padding keeps short texts as likely to collide as long ones.
        kmers = np.concatenate([kmers, np.zeros(self.picks - 1, np.uint64)])
        labelled = _label_occurrences(kmers)
        batch_size = max(RANKS_PER_BATCH // len(kmers), 1)
        for start in range(0, len(permutations), batch_size):
            ranks = permutations[start : start + batch_size, None] * labelled
            min_indices = np.argpartition(ranks, self.picks - 1, axis=1)[
                :, : self.picks
            ]
            sketches[start : start + batch_size] = kmers[np.sort(min_indices, axis=1)]


def assign_duplicate_classes(
    docs: DataFrame, similarity: OrderSimilarity = OrderSimilarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the lowest id in its class) and ``keep`` flag.

    A class is a connected component of similar documents. All texts without words form one class.
    Null ids sort first, and rows with the same id and text get the same result. Texts are never
    truncated, other columns are dropped, and empty input produces empty output.
    """
    representatives_df = _find_representative_documents(docs, similarity).distinct()
    representative = coalesce("first", "place")
    return (
        docs.select(document_key().alias("place"))
        .join(representatives_df, "place", "left")
        .select(
            "place.doc_id", representative["doc_id"], col("place") == representative
        )
        .toDF("doc_id", "class_id", "keep")
    )


def remove_near_duplicates(
    docs: DataFrame, similarity: OrderSimilarity = OrderSimilarity()
) -> DataFrame:
    """Keep one full row per duplicate class, even if its representative row is repeated."""
    classes_df = _find_representative_documents(docs, similarity).withColumnRenamed(
        "place", "document"
    )
    classes_df = checkpoint(classes_df.groupBy("document", "first").count())
    is_representative = col("document") == col("first")
    is_repeated = col("count") > 1
    unique_df = join_decisions(
        docs, classes_df.filter(~is_representative | is_repeated), "left_anti"
    )
    repeated_df = join_decisions(
        docs, classes_df.filter(is_representative & is_repeated), "left_semi"
    )
    return unique_df.union(repeated_df.dropDuplicates(["document"])).select("row.*")


def _find_representative_documents(
    docs: DataFrame, similarity: OrderSimilarity
) -> DataFrame:
    keyed_df = docs.select(document_key().alias("place"), text_or_empty().alias("text"))
    return find_class_representatives(keyed_df, similarity, docs.count())


def _label_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Hash each k-mer together with its number of previous occurrences."""
    order = np.argsort(kmers, kind="stable")
    index = np.arange(len(kmers), dtype=np.uint64)
    prior_counts = np.empty_like(index)
    prior_counts[order] = index - np.maximum.accumulate(
        index * is_run_start(kmers[order])
    )
    return mix64(kmers + (prior_counts + 1) * GOLDEN_GAMMA)
