"""The nightly pipeline: load, build, and publish the models where dashboards can read them by name."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from playlog.plans import build, core_load
from playlog.session import run_concurrently
from playlog.storage.publication import Publication
from playlog.storage.warehouse import Warehouse


class NightlyResult(NamedTuple):
    """The result of a nightly run. ``outcome`` is 'ok', 'load_failed' or 'tests_failed'."""

    outcome: str
    results: list[build.NodeResult]


def run_nightly_pipeline(
    warehouse: Warehouse,
    responses_df: DataFrame,
    target: Publication,
    limit: int | None = None,
    **build_options,
) -> NightlyResult:
    """Load the latest complete snapshot, build the models, and publish each one with its ``source_run``.

    A failed load changes nothing. Tables skipped by the build keep their published data. Any previously
    built view is republished, since it always reflects the most recent load.
    """
    results = build.load_then_build(warehouse, responses_df, limit, **build_options)
    if results is None:
        return NightlyResult("load_failed", [])
    built_nodes = {result.node for result in results if result.status == "built"}
    published_views = set(target.tables()) - set(warehouse.tables())
    models = {
        name: df
        for name, df in build.get_relations(warehouse).items()
        if name in built_nodes | published_views
    }
    target.replace(models, source_run=core_load.get_loaded_run(warehouse))
    return NightlyResult("ok" if build.succeeded(results) else "tests_failed", results)


def summarise_published_models(
    target: Publication, date_columns: Mapping[str, str]
) -> dict[str, tuple]:
    """Return each given model's source run, row count, distinct song count and latest date, as published."""

    def summarise_model(model: str) -> tuple:
        if not (metadata := target.notes(model)):
            return None, 0, 0, None
        stats_df = target.read(model).selectExpr(
            "count(*)", "count(DISTINCT song_id)", f"max({date_columns[model]})"
        )
        return metadata["source_run"], *stats_df.first()

    return run_concurrently(target.spark, summarise_model, date_columns)
