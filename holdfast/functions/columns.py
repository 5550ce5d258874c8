"""Helpers for building column expressions."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, from_json, lit, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so it can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal from JSON to avoid one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def lookup(key: ColumnOrName, mapping: Mapping[Any, Any], data_type: str) -> Column:
    """Look up ``key`` in a small mapping, returning null for unmatched keys."""
    key = as_column(key)
    cases = [when(key.eqNullSafe(map_key), value) for map_key, value in mapping.items()]
    return coalesce(*cases, lit(None)).cast(data_type)


def first_match(rules: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Return the name of the first matching rule, or ``otherwise`` if none match."""
    cases = [when(condition, name) for name, condition in rules.items()]
    return coalesce(*cases, lit(otherwise).cast("string"))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(and_, conditions, lit(True))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions in each row. Conditions must not be null."""
    return reduce(add, (condition.cast("int") for condition in conditions), lit(0))
