import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from stationlab.llm.batches import (
    ARROW_BATCH_BYTES,
    to_list_array,
    map_batches,
    lengths_to_offsets,
)


@pytest.mark.parametrize(
    "lengths",
    [[], [0], [ARROW_BATCH_BYTES // 4], [0, 1_000, 3] * 400],
    ids=["no rows", "empty row", "row beyond a batch", "many batches"],
)
def test_map_batches_preserves_values_and_order_for_any_output_size(spark, lengths):
    offsets = lengths_to_offsets(lengths)

    def generate_sequences(batches):
        for _ in batches:
            numbers = to_list_array(np.arange(offsets[-1]), offsets)
            yield [pa.StructArray.from_arrays([numbers], ["numbers"])]

    result_df = map_batches(
        spark.range(0, 1, 1, 1), generate_sequences, "row struct<numbers array<long>>"
    )
    actual = result_df.select(col("row.numbers")).toArrow()["numbers"].combine_chunks()
    assert actual.value_lengths().to_pylist() == lengths
    assert np.array_equal(actual.flatten(), np.arange(offsets[-1]))
