"""Result type returned by prediction jobs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from playlog.session import run_concurrently
from playlog.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# SQL predicate for users excluded from training and reserved for evaluation.
IS_HOLDOUT_USER = "uid % 5 = 0"


@dataclass(frozen=True)
class Prediction:
    """Predicted ``rows``, a single row of ``quality`` metrics, and optional ``next_show`` predictions."""

    rows: DataFrame
    quality: DataFrame
    next_show: DataFrame | None = None

    def store(self, warehouse: Warehouse, name: str) -> DataFrame:
        """Write the tables ``name``, ``<name>_quality`` and, if present, ``<name>_next_show``; return the first."""
        tables = {name: self.rows, f"{name}_quality": self.quality}
        if self.next_show is not None:
            tables[f"{name}_next_show"] = self.next_show
        with warehouse.transaction() as transaction:
            run_concurrently(
                warehouse.spark,
                lambda table: transaction.replace(table, tables[table]),
                tables,
            )
        logger.info("%s: %s", name, warehouse.read(f"{name}_quality").first().asDict())
        return warehouse.read(name)
