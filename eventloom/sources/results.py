"""Save and load named results and reports."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from eventloom.sources.ledger import Ledger, Snapshot

log = logging.getLogger(__name__)


def save_results(
    path: str,
    results: Mapping[str, DataFrame],
    reports: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Save each result as its own table in one atomic commit and return the saved tables.

    Existing tables with the same names are replaced; others are unchanged. ``reports`` are tables
    of data quality issues. They are saved the same way and logged as warnings if non-empty.
    """
    tables = {**results, **(reports or {})}
    ledger = Ledger(next(iter(tables.values())).sparkSession, path)
    parts_by_table = ledger.write_all(tables)
    snapshot = ledger.commit(ledger.snapshot(), parts_by_table)
    log_report_warnings(ledger, snapshot, reports or ())
    return {name: ledger.read(name, snapshot) for name in results}


def save_result(
    path: str, name: str, result: DataFrame, **reports: DataFrame
) -> DataFrame:
    """Save a single result with any related reports and return the saved table."""
    return save_results(path, {name: result}, reports)[name]


def save_reports(path: str, **reports: DataFrame) -> None:
    """Save data quality reports without any results."""
    save_results(path, {}, reports)


def load_result(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Load the latest version of the named result or report."""
    return Ledger(spark, path).read(name)


def log_report_warnings(
    ledger: Ledger, snapshot: Snapshot, report_names: Iterable[str]
) -> None:
    """Log a warning with the row count and path of each non-empty report."""
    for name in report_names:
        for part in snapshot.parts(name):
            if part.rows:
                log.warning("%s: %d, listed in %s", name, part.rows, ledger.path(part))
