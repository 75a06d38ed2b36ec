"""Test that a lookup join's internal columns do not collide with input columns."""

import pytest
from pyspark.sql.functions import col, lit

from skytally.operators.lookup import BROADCAST_THRESHOLD_KEY, Lookup
from tests.support import collect_tuples


@pytest.mark.parametrize("broadcast_bytes", ["10000000", "0"])
def test_join_preserves_input_columns_named_like_internal_columns(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_THRESHOLD_KEY, broadcast_bytes)
    colliding_names = ["_match_key", "_match_key_", "_SALT", "_copy"]
    input_df = spark.range(40).select(
        (col("id") % 2).alias("key"),
        *(lit(name).alias(name) for name in colliding_names)
    )
    lookup_df = spark.range(1).select(
        col("id").alias("key"), lit("found").alias("value")
    )
    joined_df = Lookup(lookup_df, ["key"]).join(input_df)
    assert joined_df.columns == ["key", *colliding_names, "value"]
    assert (
        sorted(collect_tuples(joined_df))
        == [(0, *colliding_names, "found")] * 20 + [(1, *colliding_names, None)] * 20
    )
