"""Build the design matrix: numeric features, then one-hot encoded categoricals with the first level dropped."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    get,
    lit,
    zip_with,
)

from holdfast.errors import InputError
from holdfast.functions.columns import all_of, count_true, nested_literal
from holdfast.functions.numbers import is_finite
from holdfast.operators.groups import stack_levels
from holdfast.operators.lookups import lookup_join
from holdfast.operators.ranking import global_rank


@dataclass(frozen=True)
class Features:
    """The input columns of a model.

    Every task holds a copy of the model, so ``max_levels`` caps the total number of categorical levels.
    Exceeding it raises an error; levels are never silently dropped.
    """

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    max_levels: int = 5_000

    @property
    def columns(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    def present_in(self, df: DataFrame) -> "Features":
        """Return the subset of features that exist in ``df``."""
        available_cols = set(df.columns)
        return Features(
            tuple(name for name in self.numeric if name in available_cols),
            tuple(name for name in self.categorical if name in available_cols),
            self.max_levels,
        )

    def are_complete(self) -> Column:
        """Return a predicate for valid model input: all numeric features are finite. Categoricals may be null."""
        return all_of(is_finite(name) for name in self.numeric)


@dataclass(frozen=True)
class Encoding:
    """A fitted encoding: the numeric feature names and the sorted levels of each categorical column."""

    numeric: list[str]
    levels: dict[str, list[str]]

    @property
    def names(self) -> list[str]:
        """The encoded feature names, in the same order as ``values``."""
        return [
            *self.numeric,
            *(f"{column}_{level}" for column, level in self._indicators()),
        ]

    @cached_property
    def values(self) -> Column:
        """The encoded row as an array column. Null and unseen levels encode as all zeros."""
        string_cols = {column: col(column).cast("string") for column in self.levels}
        indicators = array(
            *(
                string_cols[column].eqNullSafe(level)
                for column, level in self._indicators()
            )
        )
        return concat(
            array(*self.numeric).cast("array<double>"), indicators.cast("array<double>")
        )

    def level_numbers(self) -> list[Column]:
        """Return the 1-based index of the active indicator for each categorical column, or 0 if none is set."""
        indices = []
        for column, levels in self.levels.items():
            position = array_position(
                lit(levels[1:]).cast("array<string>"), col(column).cast("string")
            )
            indices.append(coalesce(position, lit(0)))
        return indices

    def by_level(self, entries: Sequence[Sequence], data_type: str) -> Column:
        """Return an array with one item per categorical column, looked up in its ``entries`` by ``level_numbers``.

        Uses a single ``zip_with`` over the columns. One expression per column would quickly make Spark's generated
        method too large for the JVM to compile, slowing the whole stage several times over.
        """
        tables = [
            {"levels": levels[1:], "entries": items}
            for levels, items in zip(self.levels.values(), entries)
        ]
        lookups = nested_literal(
            tables, f"array<struct<levels: array<string>, entries: array<{data_type}>>>"
        )
        row_levels = array(
            *(col(column).cast("string") for column in self.levels)
        ).cast("array<string>")

        def lookup_entry(level: Column, table: Column) -> Column:
            return get(
                table["entries"],
                coalesce(array_position(table["levels"], level), lit(0)),
            )

        return zip_with(row_levels, lookups, lookup_entry)

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add ``values`` as a sparse MLlib ``features`` vector, using one lookup per column."""
        if not self._indicators():
            return VectorAssembler(
                inputCols=self.numeric, outputCol="features"
            ).transform(df.drop("features"))
        tokens = array(
            *(
                concat(lit(f"{column}="), col(column).cast("string"))
                for column in self.levels
            )
        )
        encoded_df = self._indicator_lookup.transform(
            df.drop("features").withColumn("_levels", tokens)
        )
        assembler = VectorAssembler(
            inputCols=[*self.numeric, "_indicators"], outputCol="features"
        )
        return assembler.transform(encoded_df).drop("_levels", "_indicators")

    @cached_property
    def _indicator_lookup(self) -> CountVectorizerModel:
        vocabulary = [f"{column}={level}" for column, level in self._indicators()]
        return CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol="_levels", outputCol="_indicators"
        )

    def named_columns(self) -> list[Column]:
        """Return one column per encoded feature.

        Names that collide case-insensitively get a numeric suffix so the columns can be written to files.
        """
        columns, name_counts = [], Counter()
        for position, name in enumerate(self.names):
            name_counts[name.lower()] += 1
            occurrence = name_counts[name.lower()]
            columns.append(
                self.values[position].alias(
                    name if occurrence == 1 else f"{name} ({occurrence})"
                )
            )
        return columns

    def count_unseen(self) -> Column:
        """Count each row's non-null categorical values that were not seen during fitting."""
        return count_true(
            col(column).isNotNull() & ~col(column).isin(levels)
            for column, levels in self.levels.items()
        )

    def _indicators(self) -> list[tuple[str, str]]:
        return [
            (column, level)
            for column, levels in self.levels.items()
            for level in levels[1:]
        ]


def _category_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return stack_levels(df, columns).dropna().distinct()


def fit_encoding(df: DataFrame, features: Features) -> Encoding:
    """Fit an encoding by collecting the distinct levels of all categorical columns in one pass."""
    levels = {column: [] for column in features.categorical}
    level_rows = (
        _category_levels(df, features.categorical).take(features.max_levels + 1)
        if levels
        else []
    )
    if len(level_rows) > features.max_levels:
        raise InputError(
            f"over {features.max_levels} category levels; collapse rare ones or raise max_levels"
        )
    for column, level in sorted(level_rows):
        levels[column].append(level)
    return Encoding(list(features.numeric), levels)


def encoded_entries(df: DataFrame, features: Features, key: str) -> DataFrame:
    """Return the design matrix in long format: ``key``, ``feature``, ``feature_index`` and ``value``.

    Emits one row per numeric feature and active indicator. Levels stay in a DataFrame instead of being
    collected to the driver, so there is no cardinality limit.
    """
    numeric = list(features.numeric)
    categorical = list(features.categorical)
    entries = df.unpivot(key, numeric, "feature", "value").withColumn(
        "feature_index", array_position(lit(numeric), col("feature")) - 1
    )
    if categorical:
        column_position = array_position(lit(categorical), col("feature"))
        ranked_levels = global_rank(
            _category_levels(df, categorical), ["level"], within="feature"
        )
        indicator_counts = [
            max(ranked_levels.sizes.get(column, 0) - 1, 0) for column in categorical
        ]
        offsets = lit(
            [
                len(numeric) + sum(indicator_counts[:i])
                for i in range(len(indicator_counts))
            ]
        )
        index = element_at(offsets, column_position.cast("int")) + col("rank") - 2
        indicators = ranked_levels.rows.filter("rank > 1").select(
            "feature", "level", index.alias("feature_index")
        )
        active_df = lookup_join(
            stack_levels(df, categorical, [key]),
            indicators,
            ["feature", "level"],
            key,
            "inner",
        )
        one_hot_df = active_df.withColumns(
            {"feature": concat_ws("_", "feature", "level"), "value": lit(1.0)}
        )
        entries = entries.unionByName(one_hot_df.drop("level"))
    return entries.select(
        key, "feature", col("feature_index").cast("int"), col("value").cast("double")
    )
