"""Jobs that turn uploaded CSV lines into typed tables and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import shared_dir, table_dir
from ..sources import csv_lines
from ..sources.store import write_table
from ..sources.tables import read_table


def parsed_lines(spark: SparkSession, data_dir: str, kind: str | None = None) -> DataFrame:
    """The parsed lines of all model loaders, or of the files of one ``kind``."""
    lines = read_table(spark, data_dir, "csv_lines")
    return csv_lines.parse_lines(csv_lines.lines_of_kind(lines, kind) if kind else csv_lines.once_per_line(lines))


def _load(spark, data_dir, kind, select):
    """Write the kind's parsed rows and its rejected lines; return the parsed table."""
    shared_dir(spark)
    parsed = parsed_lines(spark, data_dir, kind).checkpoint()
    write_table(csv_lines.quarantine_rows(parsed), f"{table_dir(spark, data_dir, 'csv_quarantine')}/kind={kind}")
    return write_table(select(parsed), table_dir(spark, data_dir, f"csv_{kind}_rows"))


def load_regression_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "regression", csv_lines.regression_rows)


def load_classification_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "classification", csv_lines.classification_rows)


def load_xy_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "polynomial", csv_lines.xy_rows)


def load_vector_target_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "nn_regression", csv_lines.vector_target_rows)


def load_pairs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = csv_lines.lines_of_kind(read_table(spark, data_dir, "csv_lines"), csv_lines.PAIRS)
    return write_table(csv_lines.pairs_rows(lines), table_dir(spark, data_dir, "csv_pairs_rows"))


def csv_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected line of the four model loaders, written as the quarantine table."""
    return write_table(csv_lines.quarantine_rows(parsed_lines(spark, data_dir)),
                       table_dir(spark, data_dir, "csv_quarantine_all"))
