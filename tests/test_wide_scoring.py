"""Tests that models with many categorical columns return correct values and generate JIT-compilable code."""

import re

import numpy as np

from holdfast.operators.binning import Binning, decode_bins
from holdfast.operators.encoding import Encoding
from holdfast.operators.logistic import NewtonLogistic
from holdfast.runtime import materialize
from tests.support import as_pandas

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_LIMIT_BYTES = 8_000
LEVELS = ["", "Yes", 'a, "b"', "yes", "é\\"]
ENCODING = Encoding(["id"], {f"c{i}": LEVELS[: i % 6] for i in range(40)})


def create_wide_df(spark):
    categories = [*LEVELS, None, "unseen"]
    rows = [
        (row_id, *(categories[(row_id + col_index) % 7] for col_index in range(40)))
        for row_id in range(7)
    ]
    schema = ", ".join(["id long", *(f"{column} string" for column in ENCODING.levels)])
    return materialize(
        spark.createDataFrame(rows, schema).withColumn("encoded", ENCODING.values)
    )


def get_max_method_size(df, capsys):
    df.explain("codegen")
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    )


def test_wide_binning_is_correct_and_within_jit_limit(spark, capsys):
    binned_df = Binning(ENCODING, [[2.5]]).with_cell(create_wide_df(spark), "cell")
    assert get_max_method_size(binned_df, capsys) < JIT_METHOD_LIMIT_BYTES
    actual = as_pandas(binned_df)
    expected = np.c_[actual.id > 2.5, np.stack(actual.encoded)[:, 1:]]
    np.testing.assert_array_equal(
        decode_bins("".join(actual.cell), len(ENCODING.names)).T, expected
    )


def test_wide_logistic_scoring_is_correct_and_within_jit_limit(spark, capsys):
    coefficients = np.random.default_rng(0).normal(0, 0.2, len(ENCODING.names) + 1)
    scored_df = NewtonLogistic(ENCODING, coefficients.tolist()).score(
        create_wide_df(spark)
    )
    assert get_max_method_size(scored_df, capsys) < JIT_METHOD_LIMIT_BYTES
    actual = as_pandas(scored_df)
    margins = np.stack(actual.encoded) @ coefficients[:-1] + coefficients[-1]
    np.testing.assert_allclose(
        actual.churn_prob, 1 / (1 + np.exp(-margins)), rtol=1e-12
    )
