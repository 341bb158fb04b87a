"""Metrics reporting for job runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from starforge.operators.profile import count_rows

log = logging.getLogger(__name__)

Report = dict[str, int]


def report_metrics(job: str, **metrics: DataFrame | int) -> Report:
    """Log and return a job's metrics. DataFrames are reported as row counts."""
    dataframes = {
        name: value for name, value in metrics.items() if isinstance(value, DataFrame)
    }
    result = metrics | (count_rows(dataframes) if dataframes else {})
    log.info(
        "%s: %s", job, ", ".join(f"{name}={value}" for name, value in result.items())
    )
    return result
