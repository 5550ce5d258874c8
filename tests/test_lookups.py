"""Test joining per-group aggregates back to the input rows."""

import pytest

from holdfast.operators.lookups import BROADCAST_BYTES, lookup_join
from tests.support import assert_same_rows, create_df


@pytest.mark.parametrize("broadcast_bytes", [0, BROADCAST_BYTES])
def test_lookup_join_preserves_input_columns_regardless_of_name(spark, broadcast_bytes):
    schema = "id int, plan string, _salt string, _found_plan string"
    df = create_df(spark, schema, [(1, "a", "s", "f"), (2, None, "t", "g")])
    rates = create_df(spark, "plan string, rate double", [("a", 0.5), (None, 0.25)])
    joined = lookup_join(df, rates, ["plan"], "id", broadcast_bytes=broadcast_bytes)
    assert_same_rows(
        joined.collect(), [(1, "a", "s", "f", 0.5), (2, None, "t", "g", 0.25)]
    )
