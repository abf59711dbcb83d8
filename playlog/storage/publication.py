"""Publish tables for external consumers, each as a plain Parquet directory of current rows at a fixed path."""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playlog.session import run_concurrently
from playlog.storage.files import Folder

MARKER_FILE = "_PUBLISHED"
SUPERSEDED_DIR = "_superseded"


class Publication:
    """A directory of published ``<name>.parquet`` tables.

    A new version is written to a staging directory and then renamed into place. The previous version is kept under
    ``_superseded``, which readers skip and the directory's owner may clear. Anything that was not published here
    is never modified.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)

    def path(self, name: str) -> str:
        return f"{self._folder.path}/{name}.parquet"

    def tables(self) -> list[str]:
        return [
            name.removesuffix(f".parquet/{MARKER_FILE}")
            for name in self._folder.names(f"*.parquet/{MARKER_FILE}")
        ]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def notes(self, name: str) -> dict:
        """Return the metadata published with a table, or an empty dict if the table is not published."""
        marker = f"{name}.parquet/{MARKER_FILE}"
        return (
            json.loads(self._folder.read_text(marker))
            if self._folder.has(marker)
            else {}
        )

    def replace(self, tables: Mapping[str, DataFrame], **metadata) -> None:
        """Publish tables with JSON ``metadata``. No table becomes visible until all are written."""
        with self.drafts() as staging_dir:
            run_concurrently(
                self.spark,
                lambda name: tables[name].write.parquet(f"{staging_dir}/{name}"),
                tables,
            )
            for name in tables:
                self.promote(f"{staging_dir}/{name}", name, **metadata)

    @contextmanager
    def drafts(self) -> Iterator[str]:
        """Yield a staging directory that is deleted on exit, along with anything that was not promoted."""
        with self._folder.temporary_subfolder("_drafts") as staging_dir:
            yield staging_dir

    def promote(self, staging_path: str, name: str, **metadata) -> None:
        """Publish a Parquet directory staged under ``drafts`` as the table ``name``."""
        Folder(self.spark, staging_path).create_text(MARKER_FILE, json.dumps(metadata))
        if self._folder.has(f"{name}.parquet"):
            self.withdraw(name)
        self._folder.rename(
            staging_path.removeprefix(f"{self._folder.path}/"), f"{name}.parquet"
        )

    def withdraw(self, name: str) -> None:
        if name not in self.tables():
            raise FileExistsError(
                f"{self.path(name)} was not published here, and is left as it is"
            )
        self._folder.rename(
            f"{name}.parquet", f"{SUPERSEDED_DIR}/{name}-{uuid.uuid4().hex}"
        )
