"""Build all models in dependency order, skipping those downstream of a failed key test."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame

from playlog.models import setlists, songs
from playlog.models.facts import attendee_setlists
from playlog.models.staging import stage
from playlog.plans.core_load import load_core, raw_tables
from playlog.quality.key_tests import KEY_TESTS, run_key_tests
from playlog.quality.quarantine import find_cast_failures
from playlog.schemas import RAW_TABLES
from playlog.session import run_concurrently
from playlog.sources.era_file import read_era_file
from playlog.storage.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)

ERAS_TABLE = "era_periods"
STATE_KEY = "last_build"
RESULT_SCHEMA = "node STRING, status STRING, row_count BIGINT"


class CastFailureError(ValueError):
    """Raised when a strict build finds a raw value that cannot be cast to its staging type."""


class Model(NamedTuple):
    """A table or view, built by calling ``make`` with its ``inputs``."""

    name: str
    inputs: list[str]
    make: Callable[..., DataFrame]
    is_table: bool = False


ATTENDEE_SETLISTS_MODEL = Model(
    "attendee_setlists", ["raw_setlists", "user_attendance"], attendee_setlists
)


class NodeResult(NamedTuple):
    """The result of a build node: 'built' for a model, 'pass' or 'fail' for a test, or 'skipped' for either."""

    node: str
    status: str
    row_count: int | None = None


def succeeded(results: list[NodeResult]) -> bool:
    return all(result.status != "fail" for result in results)


def _read_eras(warehouse: Warehouse, from_file: bool) -> DataFrame:
    return (
        warehouse.read(ERAS_TABLE)
        if from_file
        else setlists.standard_eras(warehouse.spark)
    )


def _model_layers(eras_df: DataFrame) -> list[list[Model]]:
    """Return the models in dependency layers. Models within a layer are independent and are built concurrently."""
    staging_models = [
        Model(f"stage_{resource}", [table], partial(stage, resource=resource))
        for resource, table in RAW_TABLES.items()
    ]
    shared_inputs = ["stage_setlists", "show_date_gap"]
    return [
        [*staging_models, Model("stage_eras", [], lambda: eras_df)],
        [
            Model(
                "show_date_gap",
                ["stage_setlists"],
                setlists.show_date_gap,
                is_table=True,
            )
        ],
        [
            Model("songs_last_played", shared_inputs, songs.songs_last_played),
            Model(
                "setlists_report",
                [*shared_inputs, "stage_eras"],
                setlists.setlists_report,
                is_table=True,
            ),
        ],
        [
            Model(
                "song_stats",
                ["setlists_report", "show_date_gap"],
                songs.song_stats,
                is_table=True,
            )
        ],
    ]


@dataclass
class _BuildRun:
    """The state of a build in progress. ``sound`` holds the relations that exist and have passed their tests."""

    transaction: Transaction
    sound: dict[str, DataFrame] = field(default_factory=dict)
    results: list[NodeResult] = field(default_factory=list)

    def admit(self, relations: Mapping[str, DataFrame]) -> None:
        """Run key tests on new relations and make those that pass available to downstream models."""
        self.sound.update(relations)
        for test, violation_count in run_key_tests(relations).items():
            self.results.append(
                NodeResult(
                    test.name, "fail" if violation_count else "pass", violation_count
                )
            )
            if violation_count:
                logger.error(
                    "Test %s failed with a count of %d", test.name, violation_count
                )
                self.sound.pop(test.table, None)

    def run(self, layer: list[Model]) -> None:
        runnable = {
            model.name: model
            for model in layer
            if self.sound.keys() >= set(model.inputs)
        }
        skipped = [model.name for model in layer if model.name not in runnable]
        skipped += [test.name for test in KEY_TESTS if test.table in skipped]
        built = run_concurrently(
            self.transaction.warehouse.spark,
            lambda name: self._make(runnable[name]),
            runnable,
        )
        self.results += [
            NodeResult(name, "built", row_count)
            for name, (_, row_count) in built.items()
        ]
        self.results += [NodeResult(name, "skipped") for name in skipped]
        self.admit({name: df for name, (df, _) in built.items()})

    def _make(self, model: Model) -> tuple[DataFrame, int]:
        df = model.make(*[self.sound[name] for name in model.inputs])
        if not model.is_table:
            df.createOrReplaceTempView(model.name)
            return df, df.count()
        warehouse = self.transaction.warehouse
        batch = warehouse.stage(model.name, df, row_count="count(*)")
        self.transaction.replace(model.name, batch)
        return warehouse.scan(batch), batch.measured["row_count"]


def load_eras(warehouse: Warehouse, era_file: str) -> int:
    """Overwrite the era table from its CSV file and return its row count. Invalid lines go to ``rejected_eras``."""
    valid_df, rejected_df = read_era_file(warehouse.spark, era_file)
    tables = {ERAS_TABLE: valid_df, "rejected_eras": rejected_df}
    batches = run_concurrently(
        warehouse.spark,
        lambda t: warehouse.stage(t, tables[t], lines="count(*)"),
        tables,
    )
    with warehouse.transaction() as transaction:
        for table, batch in batches.items():
            transaction.replace(table, batch)
    if rejected_count := batches["rejected_eras"].measured["lines"]:
        logger.warning(
            "%d lines of %s were rejected; see rejected_eras", rejected_count, era_file
        )
    return batches[ERAS_TABLE].measured["lines"]


def build_models(
    warehouse: Warehouse,
    raw_dfs: Mapping[str, DataFrame],
    era_file: str | None = None,
    eras_from_file: bool = False,
    strict: bool = False,
) -> list[NodeResult]:
    """Build and test all models from the raw tables in ``raw_dfs``, keyed by resource.

    A failed test skips the models downstream of its table, which keep their previous data; other
    branches continue. Tables are replaced together at the end, and views are registered in the session.

    ``era_file`` is loaded if given, and overrides the standard eras when ``eras_from_file`` is set.
    A ``strict`` build fails before writing anything if staging would cast a value to null.
    """
    if strict and (cast_failure := find_cast_failures(raw_dfs).first()):
        raise CastFailureError(f"Unreadable raw value: {cast_failure.asDict()}")
    with warehouse.transaction() as transaction:
        build = _BuildRun(transaction)
        if era_file:
            build.results.append(
                NodeResult(ERAS_TABLE, "built", load_eras(warehouse, era_file))
            )
        build.admit({RAW_TABLES[resource]: df for resource, df in raw_dfs.items()})
        for layer in _model_layers(_read_eras(warehouse, eras_from_file)):
            build.run(layer)
        state = {
            "succeeded": succeeded(build.results),
            "eras_from_file": eras_from_file,
            "results": build.results,
        }
        transaction.set_state(STATE_KEY, state)
    return build.results


def get_relations(warehouse: Warehouse, *extra_models: Model) -> dict[str, DataFrame]:
    """Return the warehouse tables, plus the views in the build and ``extra_models`` whose inputs are available."""
    relations = {table: warehouse.read(table) for table in warehouse.tables()}
    eras_df = _read_eras(
        warehouse, warehouse.state(STATE_KEY, {}).get("eras_from_file", False)
    )
    for model in chain(*_model_layers(eras_df), extra_models):
        if not model.is_table and relations.keys() >= set(model.inputs):
            relations[model.name] = model.make(
                *[relations[name] for name in model.inputs]
            )
    return relations


def register_views(warehouse: Warehouse) -> None:
    """Register the warehouse tables and views, including ``attendee_setlists``, as Spark SQL temp views."""
    for name, df in get_relations(warehouse, ATTENDEE_SETLISTS_MODEL).items():
        df.createOrReplaceTempView(f"`{name.replace('`', '``')}`")


def load_then_build(
    warehouse: Warehouse,
    responses_df: DataFrame,
    limit: int | None = None,
    **build_options,
) -> list[NodeResult] | None:
    """Run the nightly core load, then the build. Return None without building if the load fails.

    Both steps are atomic and idempotent, so an interrupted run can simply be retried.
    """
    if load_core(warehouse, responses_df, limit) is None:
        return None
    return build_models(warehouse, raw_tables(warehouse), **build_options)
