"""Publish the loaded dataset to a shared folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from playlog.quality.profile import profile_columns
from playlog.schemas import RAW_TABLES
from playlog.session import run_concurrently
from playlog.storage.publication import Publication

LOADED_TABLES = [*RAW_TABLES.values(), "raw_users", "user_attendance", "sweep_log"]


def publish(tables: Mapping[str, DataFrame], target: Publication) -> DataFrame:
    """Write ``tables`` to ``target``, remove any other published tables, and return the manifest."""
    target.replace(tables)
    for table in set(target.tables()) - set(tables):
        target.withdraw(table)
    return build_manifest(target)


def build_manifest(target: Publication) -> DataFrame:
    """Return exact row, null and distinct counts for every column of every published table."""
    return profile_columns(
        run_concurrently(target.spark, target.read, target.tables())
    ).drop("text_chars")
