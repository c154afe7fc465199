"""Extract article text from web pages using wrapper induction over pages from the same host."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    lower,
    pmod,
    regexp_extract,
    xxhash64,
)

from stationlab.llm.batches import Batches, Columns, map_batches, iter_records
from stationlab.llm.dom import parse_html
from stationlab.llm.wrappers import extract_main_texts
from stationlab.lookup import LookupTable

HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# Split a cohort if hash skew or duplicates push it past this much HTML or twice its target page count.
COHORT_CHARACTERS = 8 * 2**20


def extract_articles(pages: DataFrame, cohort_pages: int = 32) -> DataFrame:
    """Extract each page's article from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Each host's pages are hash-partitioned into cohorts of about ``cohort_pages``. Each cohort induces
    its own wrapper from all of its pages, so a page is shuffled and parsed once, and the largest
    host is spread across all tasks. See ``wrappers.extract_main_texts`` for what is extracted.

    Null or empty HTML produces empty text. A page whose URL has no host is processed on its own.
    Pages are never truncated, and ties in slot weight resolve to the first slot. Duplicate rows
    and null ids each produce a row, other columns are dropped, and empty input returns no rows.
    """
    host = lower(
        regexp_extract(coalesce(col("url").cast("string"), lit("")), HOST_PATTERN, 1)
    )
    pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        coalesce(col("html").cast("string"), lit("")).alias("html"),
        host.alias("host"),
    )
    cohort_counts = pages.groupBy("host").agg(
        ceil(count("*") / cohort_pages).alias("cohorts")
    )
    pages_with_counts = LookupTable(
        cohort_counts.filter(col("cohorts") > 1), ["host"]
    ).join(pages, "left")
    cohort = pmod(xxhash64("page_id", "url"), coalesce("cohorts", lit(1)))
    partitioned = pages_with_counts.select(
        *pages.columns, cohort.alias("cohort")
    ).repartition("host", "cohort")

    def extract_partition(batches: Batches) -> Iterator[Columns]:
        for rows in _iter_cohorts(batches, 2 * cohort_pages):
            page_ids, urls, htmls = zip(*rows, strict=True)
            texts = extract_main_texts([parse_html(html) for html in htmls])
            yield page_ids, urls, texts, list(map(len, texts))

    sorted_pages = partitioned.sortWithinPartitions(
        "host", "cohort", "page_id", "url", "html"
    )
    return map_batches(
        sorted_pages,
        extract_partition,
        "page_id long, url string, text string, n_chars long",
    )


def _iter_cohorts(batches: Batches, max_pages: int) -> Iterator[list[tuple]]:
    """Yield the ``(page_id, url, html)`` rows of each cohort of pages to align together."""
    rows, buffered_chars, current_key = [], 0, None
    for page_id, url, html, host, cohort in iter_records(batches):
        is_full = len(rows) >= max_pages or buffered_chars >= COHORT_CHARACTERS
        if rows and (is_full or not host or (host, cohort) != current_key):
            yield rows
            rows, buffered_chars = [], 0
        rows.append((page_id, url, html))
        buffered_chars = buffered_chars + len(html)
        current_key = (host, cohort)
    if rows:
        yield rows
