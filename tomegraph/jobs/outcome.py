"""Job results and metrics logging."""

from __future__ import annotations

import logging
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

_LOG = logging.getLogger("tomegraph")


class JobResult(NamedTuple):
    """A job's output ``rows``, which are not collected to the driver, and a ``report`` of summary metrics."""

    rows: DataFrame
    report: dict[str, Any]


def finish_job(job_name: str, rows: DataFrame, **report: Any) -> JobResult:
    """Log a job's report and return it with the output rows."""
    _LOG.info("%s: %s", job_name, report)
    return JobResult(rows, report)
