"""Summary reports that jobs return alongside their output."""

import logging
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from hearthlift.operators.audits import count_rejections
from hearthlift.sources.layouts import Layout
from hearthlift.sources.text_files import Locations

log = logging.getLogger("hearthlift")

Report = list[dict[str, Any]]


@dataclass(frozen=True)
class JobResult:
    """A job's output rows and its reports, keyed by title."""

    rows: DataFrame
    reports: dict[str, Report] = field(default_factory=dict)


def log_report(title: str, df: DataFrame, level: int = logging.INFO) -> Report:
    """Collect, log and return the rows of ``df``, which must stay small regardless of input size."""
    records = [row.asDict() for row in df.collect()]
    for record in records:
        log.log(
            level,
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in record.items()),
        )
    return records


def log_rejected_lines(
    source: Locations, lines_df: DataFrame, layout: Layout
) -> Report:
    """Log a source's rejected line counts by reason as warnings, and return them."""
    source_label = source if isinstance(source, str) else ", ".join(source)
    return log_report(
        f"Rejected lines in {source_label}",
        count_rejections(lines_df, layout),
        logging.WARNING,
    )
