"""Write a model's predictions together with their evaluation report."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from lingomart.sources.folders import Folder
from lingomart.sources.tables import create_table

logger = logging.getLogger(__name__)


def store_with_report(
    predictions: DataFrame,
    build_report: Callable[[DataFrame], DataFrame],
    folder: Folder,
) -> DataFrame:
    """Write ``predictions`` and ``report`` tables to a new folder and return the predictions."""
    stored_predictions = create_table(predictions, folder / "predictions")
    metrics = create_table(build_report(stored_predictions), folder / "report").first()
    logger.info("%s: %s", (folder / "report").path, metrics.asDict())
    return stored_predictions
