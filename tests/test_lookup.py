import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from stationlab.lookup import BROADCAST_THRESHOLD_BYTES, LookupTable
from stationlab.session import session_setting
from tests.support import assert_same_rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 7 and a third have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 500)
    return spark.range(0, 60_000, numPartitions=24).select(key.alias("key"))


@pytest.fixture
def table(spark):
    return spark.range(400).select(col("id").alias("key"), explode(lit(["a", "b"])))


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, table, how):
    lookup = LookupTable(table, ["key"])
    assert not lookup.is_broadcast
    assert_same_rows(lookup.join(facts, how), facts.join(table, "key", how))


@pytest.mark.usefixtures("no_broadcast")
def test_hot_and_null_keys_are_spread_across_partitions(spark, facts, table):
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined = (
            LookupTable(table, ["key"])
            .join(facts, "left")
            .withColumn("task", spark_partition_id())
        )
        partitions_per_key = dict(
            joined.groupBy("key").agg(count_distinct("task")).collect()
        )
    assert partitions_per_key.pop(7) > 1 and partitions_per_key.pop(None) > 1
    assert set(partitions_per_key.values()) == {1}


def test_broadcast_depends_on_byte_size_not_row_count(spark):
    text = repeat(col("id").cast("string"), BROADCAST_THRESHOLD_BYTES // 8)
    assert LookupTable(spark.range(9), ["id"]).is_broadcast
    assert not LookupTable(spark.range(9).withColumn("text", text), ["id"]).is_broadcast


def test_rejects_full_outer_join(facts, table):
    with pytest.raises(ValueError, match="full"):
        LookupTable(table, ["key"]).join(facts, "full")
