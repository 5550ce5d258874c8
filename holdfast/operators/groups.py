"""Category-level rates, ranks and top-N lists, plus reshaping helpers shared by grouped reports."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    when,
)

from holdfast.functions.columns import nested_literal
from holdfast.functions.numbers import finite_or_null
from holdfast.operators.ranking import global_rank

MISSING_LEVEL = "(missing)"
OTHER_LEVEL = "Other"


def constant_rows(
    spark: SparkSession, rows: Sequence[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals in the JVM, which avoids starting a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cross_join_settings(
    df: DataFrame, output_col: str, settings: Iterable[Any]
) -> DataFrame:
    """Replicate each row once per setting, so all settings can be evaluated in a single pass."""
    return df.withColumn(output_col, explode(lit(list(settings))))


def ensure_groups(df: DataFrame, group_col: str, values: Iterable[Any]) -> DataFrame:
    """Append a null placeholder row per value so empty groups appear in the output. Aggregates ignore the nulls."""
    placeholders = cross_join_settings(
        df.sparkSession.range(1, numPartitions=1), group_col, values
    ).select(group_col)
    return union_all([df, placeholders])


def stack_levels(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns into ``feature`` and a string ``level``, retaining the ``keep`` columns."""
    string_df = df.selectExpr(
        *keep, *(f"string({column}) AS {column}" for column in columns)
    )
    return string_df.unpivot(list(keep), list(columns), "feature", "level")


def stack_numbers(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str], variable_col: str
) -> DataFrame:
    """Unpivot numeric columns into ``variable_col`` and ``value``, retaining the ``keep`` columns.

    Non-finite values become null. Every column appears in the output, even if ``df`` is empty.
    """
    finite_df = df.select(
        *keep, *(finite_or_null(column).alias(column) for column in columns)
    )
    return ensure_groups(
        finite_df.unpivot(list(keep), list(columns), variable_col, "value"),
        variable_col,
        columns,
    )


def fill_missing_level(column: str) -> Column:
    """Replace nulls with ``MISSING_LEVEL``, for reports that list missing values as a category."""
    return coalesce(column, lit(MISSING_LEVEL)).alias(column)


def top_categories(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return the ``n`` most frequent non-null values with their ``count``, breaking ties by ascending value."""
    counts = df.filter(col(column).isNotNull()).groupBy(column).count()
    return counts.orderBy(desc("count"), column).limit(n)


def _is_top_category(df: DataFrame, column: str, n: int) -> Column:
    return col(column).isin(
        [row[column] for row in top_categories(df, column, n).collect()]
    )


def keep_top_categories(df: DataFrame, column: str, n: int = 5) -> DataFrame:
    """Filter to rows whose value is among the ``n`` most frequent."""
    return df.filter(_is_top_category(df, column, n))


def collapse_rare(
    df: DataFrame, column: str, keep: int = 8, other_level: str = OTHER_LEVEL
) -> DataFrame:
    """Replace nulls, and values outside the ``keep`` most frequent, with ``other_level``."""
    return df.withColumn(
        column,
        when(_is_top_category(df, column, keep), col(column)).otherwise(other_level),
    )


def churn_aggregates() -> list[Column]:
    """Return aggregate expressions over the 0/1 ``label``: ``n_customers``, ``n_churned`` and ``churn_rate``."""
    return [
        count("label").alias("n_customers"),
        count_if(col("label") == 1).alias("n_churned"),
        avg("label").alias("churn_rate"),
    ]


def rate_by_group(customers: DataFrame, group_col: str) -> DataFrame:
    """Compute ``churn_aggregates`` per non-null value of ``group_col``. Return no rows if the column is missing."""
    if group_col not in customers.columns:
        customers = customers.withColumn(group_col, lit(None).cast("string"))
    return (
        customers.filter(col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(*churn_aggregates())
    )


def rate_by_top_groups(customers: DataFrame, group_col: str, n: int = 5) -> DataFrame:
    """Compute ``rate_by_group`` for the ``n`` largest groups."""
    return rate_by_group(keep_top_categories(customers, group_col, n), group_col)


def rank_groups(
    groups: DataFrame,
    order_col: str,
    key: str,
    output_col: str,
    within: str | None = None,
) -> DataFrame:
    """Add a 1-based rank to aggregated rows by descending ``order_col``, breaking ties by ascending ``key``."""
    ranked = global_rank(groups, [desc(order_col), key], output_col, within).rows
    return ranked.withColumn(output_col, col(output_col).cast("int"))
