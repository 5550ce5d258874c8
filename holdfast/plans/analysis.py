"""Analysis results and the job that reads the input, runs the analysis and publishes the output."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.errors import InputError
from holdfast.functions.value import HORIZON_MONTHS
from holdfast.operators.forest import ForestSettings
from holdfast.operators.rfm import INACTIVE_AFTER_DAYS
from holdfast.operators.segmentation import N_SEGMENTS
from holdfast.operators.uplift import TARGETED_SHARE
from holdfast.runtime import run_in_parallel
from holdfast.sources.inputs import ReadOptions, read_input
from holdfast.sources.layouts import Layout
from holdfast.sources.outputs import Output, Version
from holdfast.sources.reports import read_report, write_report
from holdfast.sources.tables import table_path, write_scored, write_table

SCORED_TABLE = "scored_customers"
SUMMARY_TABLE = "summary"
UNREADABLE_TABLE = "unreadable_records"


@dataclass(frozen=True)
class JobSettings:
    """User-configurable job settings. Each analysis uses only the relevant ones.

    A retail customer has churned after more than ``inactive_after_days`` without a purchase. Lifetime value is
    projected over ``horizon_months``. ``targeted_share`` is the fraction of experiment recipients to target.
    The random forest seed is also used for train/test splits and segmentation.
    """

    forest: ForestSettings = ForestSettings()
    n_segments: int = N_SEGMENTS
    horizon_months: int = HORIZON_MONTHS
    inactive_after_days: int = INACTIVE_AFTER_DAYS
    targeted_share: float = TARGETED_SHARE

    def __post_init__(self):
        checks = {
            "n_segments must be at least 2": self.n_segments >= 2,
            "horizon_months must be positive": self.horizon_months > 0,
            "inactive_after_days must be positive": self.inactive_after_days > 0,
            "targeted_share must be from 0 to 1": 0 <= self.targeted_share <= 1,
        }
        if errors := [message for message, is_valid in checks.items() if not is_valid]:
            raise InputError("; ".join(errors))


@dataclass(frozen=True)
class Analysis:
    """Scored customers, a single-row summary, and additional ``tables`` keyed by name, such as rejected rows."""

    scored: DataFrame
    summary: DataFrame
    tables: dict[str, DataFrame]

    def write(self, output_dir: str) -> None:
        """Write the scored customers as CSV, the summary as JSON and the other tables as Parquet."""
        write_tasks = [
            partial(write_scored, self.scored, f"{output_dir}/{SCORED_TABLE}"),
            partial(write_report, self.summary, f"{output_dir}/{SUMMARY_TABLE}"),
            *(
                partial(write_table, df, f"{output_dir}/{name}")
                for name, df in self.tables.items()
            ),
        ]
        run_in_parallel(self.scored.sparkSession, write_tasks)

    def publish(self, output: str | None) -> Version:
        """Publish as the current version at ``output``, with the scored customers in ``output/scored_customers``."""
        destination = Output(self.scored.sparkSession, output)
        with destination.publish() as version:
            self.write(version.folder)
        destination.hand_over(version.path(SCORED_TABLE), SCORED_TABLE)
        return version


@dataclass(frozen=True)
class Run:
    """The result of a completed job: the scored customers and the published output version."""

    scored: DataFrame
    version: Version

    def saved_summary(self, schema: str) -> DataFrame:
        """Read the published summary from its JSON file."""
        return read_report(
            self.scored.sparkSession, self.version.path(SUMMARY_TABLE), schema
        )


@dataclass(frozen=True)
class AnalysisJob:
    """A job definition: the function that analyses raw rows, plus the input ``layout`` and ``table`` name."""

    analyse_rows: Callable[[DataFrame, JobSettings], Analysis]
    layout: Layout
    table: str

    def source_in(self, data_dir: str) -> str:
        """Return the path of the job's input table under ``data_dir``."""
        return table_path(data_dir, self.table)

    def analyse(
        self,
        spark: SparkSession,
        source: DataFrame | str,
        settings: JobSettings,
        options: ReadOptions = ReadOptions(),
    ) -> Analysis:
        """Analyse a DataFrame or a Parquet or CSV path. Malformed records are added to the result's ``tables``."""
        read_result = read_input(spark, source, self.layout, options)
        analysis = self.analyse_rows(read_result.rows, settings)
        return replace(
            analysis,
            tables=analysis.tables | {UNREADABLE_TABLE: read_result.unreadable},
        )

    def run(
        self,
        spark: SparkSession,
        source: DataFrame | str,
        output: str | None = None,
        settings: JobSettings = JobSettings(),
        options: ReadOptions = ReadOptions(),
    ) -> Run:
        """Analyse ``source`` and publish the results to ``output``, replacing those of any previous run."""
        analysis = self.analyse(spark, source, settings, options)
        return Run(analysis.scored, analysis.publish(output))
