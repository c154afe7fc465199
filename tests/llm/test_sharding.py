import re
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from stationlab.llm import jobs, sharding
from stationlab.llm.sharding import assign_shards, build_maglev_table, write_shards
from tests.llm.support import query
from tests.support import assert_same_rows


def test_maglev_assigns_slots_round_robin_in_preference_order(monkeypatch):
    preferences = [[3, 0, 4, 1, 5, 2, 6], [0, 2, 4, 6, 1, 3, 5], [3, 4, 5, 6, 0, 1, 2]]
    monkeypatch.setattr(
        sharding, "_preferences", lambda shard, slots: iter(preferences[shard])
    )
    assert build_maglev_table([2, 0, 1], 7) == [1, 0, 1, 0, 2, 2, 0]
    assert build_maglev_table([0, 2], 7) == [0, 0, 0, 0, 2, 2, 2]


@pytest.mark.parametrize("count", [1, 7, 64, 1000])
def test_slot_counts_per_shard_differ_by_at_most_one(count):
    slot_counts = Counter(build_maglev_table(range(count)))
    assert (
        sorted(slot_counts) == list(range(count))
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


def test_removing_a_shard_reassigns_few_other_slots():
    before = build_maglev_table(range(64))
    after = build_maglev_table(set(range(64)) - {20})
    assert sum(old not in (20, new) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("count", "slots"), [(0, 7), (8, 7), (2, 9), (1, 1), (2, 2**31 - 1)]
)
def test_rejects_invalid_shard_or_slot_counts(count, slots):
    with pytest.raises(ValueError):
        build_maglev_table(range(count), slots)


def test_assigns_shards_from_lookup_table_without_shuffle_or_python_udf(spark, capsys):
    sharded_df = assign_shards(spark.range(20_000), 8, key="id", slots=1009)
    sharded_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Exchange hash", capsys.readouterr().out
    )
    table = build_maglev_table(range(8), 1009)
    rows = sharded_df.collect()
    assert len(rows) == 20_000 and all(row.shard == table[row.slot] for row in rows)
    assert all(
        abs(count - 2500) < 200 for count in Counter(row.shard for row in rows).values()
    )


def test_write_shards_preserves_edge_case_rows_and_colocates_keys(
    odd_docs, no_docs, tmp_path
):
    conflicting_df = odd_docs.withColumns({"slot": lit("old"), "shard": lit("old")})
    written_df = write_shards(
        conflicting_df, str(tmp_path / "odd"), [3, 5, 8], slots=101
    )
    assert_same_rows(written_df.drop("slot", "shard"), odd_docs)
    assignments = written_df.select("doc_id", "shard").distinct().collect()
    assert len(assignments) == odd_docs.select("doc_id").distinct().count()
    partition_dirs = {path.name for path in tmp_path.glob("odd/shard=*")}
    assert partition_dirs == {f"shard={row.shard}" for row in assignments}
    assert write_shards(no_docs, str(tmp_path / "none"), 3).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(no_docs, str(tmp_path / "odd"), 3)


def test_writes_each_sample_document_exactly_once(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    written_df = jobs.document_shards(spark, data_dir, shards=4).select(
        "doc_id", "n_bytes"
    )
    assert_same_rows(
        written_df, query(data_dir, "SELECT doc_id, strlen(text) FROM documents")
    )
