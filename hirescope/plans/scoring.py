"""Publish model predictions together with an evaluation report."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from hirescope.sources.lake import Lake

_MAX_LOGGED_ROWS = 50

log = logging.getLogger(__name__)


def publish_predictions(
    lake: Lake,
    name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write ``predictions`` to ``gold/<name>`` and their evaluation to ``reports/<name>``; return the stored predictions."""
    table, report = lake.gold(name), lake.report(name)
    table.overwrite(predictions)
    report.overwrite(evaluate(table.read()))
    if log.isEnabledFor(logging.INFO):
        for row in report.read().take(_MAX_LOGGED_ROWS):
            log.info("%s: %s", name, row.asDict())
    return table.read()
