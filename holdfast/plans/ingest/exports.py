"""Load invoice exports from source systems that use different date formats."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from holdfast.functions.dates import parse_timestamp
from holdfast.operators.groups import union_all
from holdfast.runtime import run_in_parallel
from holdfast.sources.inputs import ReadOptions, read_input
from holdfast.sources.layouts import INVOICE_LINES
from holdfast.sources.outputs import Output
from holdfast.sources.tables import require_columns, write_table

DATE_COL = "invoice_date"
_STRING_DATE_LAYOUT = replace(
    INVOICE_LINES,
    fields=tuple(
        replace(field, data_type="string") if field.name == DATE_COL else field
        for field in INVOICE_LINES.fields
    ),
)


def load_invoice_exports(
    spark: SparkSession,
    exports: Mapping[int, tuple[str, ReadOptions]],
    output: str | None = None,
) -> DataFrame:
    """Load the exports, keyed by source ID, and publish valid typed rows to ``lines`` and the rest to ``quarantine``.

    Returns the row count (``n_lines``) per ``source``, raw ``date_text``, ``status`` and parsed ``invoice_date``.
    """

    def load_export(source_id: int, path: str, options: ReadOptions) -> DataFrame:
        def parse_dates(df: DataFrame) -> DataFrame:
            require_columns(df, [DATE_COL], f"source {source_id}")
            return df.withColumns(
                {
                    "date_text": col(DATE_COL),
                    DATE_COL: parse_timestamp(DATE_COL, options.date_format),
                }
            )

        read_result = read_input(
            spark,
            path,
            _STRING_DATE_LAYOUT,
            options,
            only=INVOICE_LINES.names,
            derive=parse_dates,
        )
        reason = coalesce("reason", when(col(DATE_COL).isNull(), "bad_date"))
        return read_result.records().withColumns(
            {"reason": reason, "source": lit(source_id)}
        )

    records = union_all(
        run_in_parallel(
            spark,
            (
                partial(load_export, source_id, *export)
                for source_id, export in exports.items()
            ),
        )
    )
    valid_lines = records.filter("reason IS NULL").drop(
        "date_text", "reason", "file", "record"
    )
    with Output(spark, output).publish() as version:
        write_table(valid_lines, version.path("lines"))
        write_table(records.filter("reason IS NOT NULL"), version.path("quarantine"))
    status = coalesce("reason", lit("ok")).alias("status")
    return records.groupBy("source", "date_text", status, DATE_COL).agg(
        count("*").alias("n_lines")
    )
