"""Tests for value tiers with many ties, as occur in lifetime values when there are few distinct fees."""

from holdfast.operators.priority import assign_value_tiers
from holdfast.runtime import materialize


def test_tied_values_are_rounded_before_sorting_not_per_comparison(spark, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    customers = spark.range(90).selectExpr(
        "id AS customer_id", "id % 2 - id * 1e-9 AS clv"
    )
    ranked = assign_value_tiers(customers, "clv", store=explain_and_materialize).rows
    (sort_node,) = [
        line for line in capsys.readouterr().out.splitlines() if "Sort [" in line
    ]
    assert "round(" not in sort_node
    assert ranked.columns == ["customer_id", "clv", "clv_rank", "clv_tier"]
    assert [row.customer_id for row in ranked.orderBy("clv_rank").collect()] == [
        *range(0, 90, 2),
        *range(1, 90, 2),
    ]
