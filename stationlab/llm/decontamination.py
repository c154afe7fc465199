"""Detect and remove training documents that contain benchmark passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
)

from stationlab.llm.documents import join_decisions
from stationlab.llm.index import PositionalIndex


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    one_in: int = 20,
) -> DataFrame:
    """Measure each indexed document's overlap with ``benchmark`` (``item_id``, ``text``).

    Each output row has the ``document`` key, ``n_words``, ``n_hit`` (words covered by any match),
    ``items`` (distinct matching item ids, sorted as strings) and ``contaminated``, which is true
    if ``n_hit`` is positive and at least ``1 / one_in`` of the words are covered.

    An item with a null id counts toward ``n_hit`` but is omitted from ``items``. Duplicate items
    count once. Duplicate documents and null ids each produce a row, null texts have zero words,
    texts are never truncated, and other columns are dropped. An empty index returns no rows, and
    an empty benchmark produces no matches.
    """
    matches_by_document = index.search(benchmark, window, slop).groupBy("document")
    match_stats = matches_by_document.agg(
        _count_covered_positions(collect_set(struct("start", "end"))).alias("n_hit"),
        sort_array(collect_set("item_id")).alias("items"),
    )
    n_hit = coalesce("n_hit", lit(0)).cast("long")
    return (
        index.documents()
        .join(match_stats, "document", "left")
        .select(
            "document",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("items", array().cast("array<string>")).alias("items"),
            ((n_hit > 0) & (one_in * n_hit >= col("n_words"))).alias("contaminated"),
        )
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    one_in: int = 20,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``measure_contamination``, preserving all columns."""
    metrics = measure_contamination(
        PositionalIndex.build(docs), benchmark, window, slop, one_in
    )
    contaminated_keys = metrics.filter("contaminated").select("document").distinct()
    return join_decisions(docs, contaminated_keys, "left_anti").select("row.*")


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        total = acc["total"] + end - greatest(acc["end"], span["start"])
        return struct(total.alias("total"), end.alias("end"))

    initial_value = struct(lit(0).alias("total"), lit(0).alias("end"))
    return aggregate(sort_array(spans), initial_value, merge_span)["total"]
