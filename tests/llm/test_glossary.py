import numpy as np
import pandas as pd

from stationlab.llm import glossary
from stationlab.llm.vocabulary import Vocabulary

# Synthetic vocabulary of 1,000 rare tokens, where each token's hash is its rank minus 500.
VOCABULARY = Vocabulary(pd.Index([]), np.array([0]), np.array([0, 1001]), None, None)


def rare_ranks(spark, num_tasks: int) -> glossary.RareTokenRanks:
    ranks_df = spark.range(0, 1000, 1, 2).selectExpr("id - 500 AS token", "id AS rank")
    return glossary.RareTokenRanks.of(ranks_df, VOCABULARY, num_tasks)


def test_ranks_are_packed_by_bucket_and_tasks_scale_with_vocabulary(spark, monkeypatch):
    assert rare_ranks(spark, 1).parcels.count() == 2 * glossary.BUCKETS_PER_TASK
    monkeypatch.setattr(glossary, "TOKENS_PER_TASK", 100)
    assert rare_ranks(spark, 1).tasks == 10


def test_rank_lookup_returns_distinct_known_tokens_per_key(spark, monkeypatch):
    def build_lookup_requests(batches):
        return (np.column_stack([batch["token"], batch["key"]]) for batch in batches)

    monkeypatch.setattr(glossary, "ENTRIES_AT_ONCE", 50)
    tokens_df = spark.range(0, 60_000, 1, 2).selectExpr(
        "id % 1400 - 700 AS token", "id % 70 - 9 AS key"
    )
    actual = rare_ranks(spark, 2).glossaries(tokens_df, build_lookup_requests).collect()
    assert sorted((key, sorted(map(tuple, entries))) for key, entries in actual) == [
        (
            key - 9,
            [(token, token + 500) for token in range(-500, 500) if token % 70 == key],
        )
        for key in range(70)
    ]
