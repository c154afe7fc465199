"""Tests for shared key detection and connected components."""

import random
from collections import Counter

import numpy as np
import pytest

from stationlab.llm import collisions, union_find
from stationlab.session import session_setting, create_small_dataframe
from tests.support import to_tuples


def listed_keys(texts):
    keys = [[int(key) for key in text.split()] for text in texts.to_pylist()]
    return np.array(sum(keys, []), np.int64), np.repeat(
        range(len(keys)), list(map(len, keys))
    )


@pytest.mark.parametrize("count_repeats", [False, True])
def test_shared_keys_match_brute_force_count(spark, monkeypatch, count_repeats):
    monkeypatch.setattr(collisions, "ENTRIES_AT_ONCE", 10)
    monkeypatch.setattr(collisions, "ENTRIES_PER_RECEIVER", 100)
    rng = random.Random(1)
    entries = [(rng.randint(-1900, -100), rng.randrange(300)) for _ in range(900)]
    entries += [(-7, item) for item in range(300)] + [(5000, 1)] * 2
    rows = [(item, str(key)) for key, item in entries]
    texts = create_small_dataframe(spark, rows, "item long, text string")
    items_by_key = {
        key: [item for other_key, item in entries if other_key == key]
        for key, _ in entries
    }
    collection_type = list if count_repeats else set
    expected = {
        (key, item)
        for key, item in entries
        if len(collection_type(items_by_key[key])) > 1
    }
    item_counts = Counter(item for _, item in entries)
    expected |= {
        (item, item)
        for item in item_counts
        if item_counts[item] > 1 and not count_repeats
    }
    result_df = collisions.find_shared_keys(
        texts, listed_keys, len(entries), count_repeats
    )
    assert (
        set(to_tuples(result_df)) == expected and result_df.rdd.getNumPartitions() == 12
    )


@pytest.mark.usefixtures("no_broadcast")
def test_finds_path_and_star_components_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(union_find, "LINKS_PER_TASK", 60)
    shuffled_path = random.Random(2).sample(range(1000, 1100), 100)
    components = [
        list(range(-50, 50)),
        shuffled_path,
        list(range(2000, 2300)),
        [7000, 7001],
    ]
    edges = [
        *zip(components[0], components[0][1:]),
        *zip(shuffled_path, shuffled_path[1:]),
    ]
    edges += (
        [(2299, leaf) for leaf in components[2]] + [(7000, 7001)] * 2 + [(9000, 9000)]
    )
    random.Random(3).shuffle(edges)
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        edges_df = create_small_dataframe(spark, edges, "a long, b long").repartition(8)
        actual = to_tuples(union_find.components(edges_df))
    assert sorted(actual) == sorted(
        (node, min(nodes)) for nodes in components for node in nodes
    )
