"""Measure the observed effect of a randomized treatment. Expects a ``treatment`` column: 1 if treated, 0 if control."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from holdfast.functions.columns import ColumnOrName, as_column

ARMS = {"treated": 1, "control": 0}


def in_arm(arm: str, value: ColumnOrName) -> Column:
    """Return ``value`` for rows in the given arm (``"treated"`` or ``"control"``), and null otherwise."""
    return when(col("treatment") == ARMS[arm], as_column(value))


def lift(outcome: ColumnOrName = "conversion") -> Column:
    """Return an aggregate of the treated mean minus the control mean, which is null if either arm has no outcomes."""
    return avg(in_arm("treated", outcome)) - avg(in_arm("control", outcome))


def lift_aggregates(outcome: ColumnOrName = "conversion") -> list[Column]:
    """Return the aggregates ``n_treated``, ``n_control``, ``treated_rate``, ``control_rate`` and ``lift``."""
    outcomes = {arm: in_arm(arm, outcome) for arm in ARMS}
    return [
        *(count(values).alias(f"n_{arm}") for arm, values in outcomes.items()),
        *(avg(values).alias(f"{arm}_rate") for arm, values in outcomes.items()),
        lift(outcome).alias("lift"),
    ]


def conversion_counts() -> list[Column]:
    """Return the aggregates ``n_<arm>`` and ``<arm>_conversions``, which are additive across groups."""
    outcomes = {arm: in_arm(arm, "conversion") for arm in ARMS}
    return [
        *(count(values).alias(f"n_{arm}") for arm, values in outcomes.items()),
        *(
            count_if(values == 1).alias(f"{arm}_conversions")
            for arm, values in outcomes.items()
        ),
    ]


def lift_from_counts() -> Column:
    """Compute lift from the columns produced by ``conversion_counts``."""
    return try_divide("treated_conversions", "n_treated") - try_divide(
        "control_conversions", "n_control"
    )
