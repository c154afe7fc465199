"""SentencePiece N-best encoding and decoding for DataFrames of documents."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    col,
    concat,
    posexplode,
    size,
    struct,
    transform,
)

from stationlab.llm.batches import Columns, broadcast, map_slices
from stationlab.llm.documents import select_id_and_text
from stationlab.llm.pieces import PieceModel

ENCODED_SCHEMA = """
    doc_id long, ids array<int>, n_tokens long, score double, round_trip boolean,
    runners_up array<struct<
        score double, edits array<struct<at int, replaces int, ids array<int>>>>>
"""


def encode(docs: DataFrame, model: PieceModel, n_best: int = 4) -> DataFrame:
    """Return the ``n_best`` segmentations of each full text, with one output row per input row.

    ``ids``, ``n_tokens`` and ``score`` describe the best segmentation, and ``round_trip`` is true
    if it decodes to the original text. ``runners_up`` stores the alternatives as small edits; see
    ``explode_segmentations``. Empty or null texts have no ids and a score of 0. Tie-breaking
    depends only on the text, so identical texts of any length get identical results. Other columns
    are dropped, and empty input gives empty output. No shuffle is needed, and only the vocabulary
    is broadcast.
    """
    if n_best < 1:
        raise ValueError("At least one segmentation must be asked for.")
    broadcast_model = broadcast(docs.sparkSession, model)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, scores, runners_up = broadcast_model.value.segment(batch["text"], n_best)
        round_trip = pc.equal(
            pa.array(broadcast_model.value.decode(ids)), batch["text"]
        )
        return batch["doc_id"], ids, ids.value_lengths(), scores, round_trip, runners_up

    return map_slices(select_id_and_text(docs), encode_batch, ENCODED_SCHEMA)


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode ``encode`` output to one row per segmentation: doc_id, 1-based rank, score and ids."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        edit_end = edit["at"] + edit["replaces"]
        suffix = F.slice(ids, edit_end + 1, size(ids) - edit_end)
        return concat(F.slice(ids, 1, edit["at"]), edit["ids"], suffix)

    def reconstruct_segmentation(runner_up: Column) -> Column:
        ids = aggregate(runner_up["edits"], col("ids"), apply_edit)
        return struct(runner_up["score"].alias("score"), ids.alias("ids"))

    ranked = array_prepend(
        transform("runners_up", reconstruct_segmentation), struct("score", "ids")
    )
    exploded = encoded.select("doc_id", posexplode(ranked).alias("index", "path"))
    return exploded.select("doc_id", (col("index") + 1).alias("rank"), "path.*")


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    Null lists, null ids and control ids produce no text. Out-of-range ids raise an error.
    """
    broadcast_model = broadcast(encoded.sparkSession, model)
    ids_df = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], broadcast_model.value.decode(batch["ids"])

    return map_slices(ids_df, decode_batch, "doc_id long, text string")
