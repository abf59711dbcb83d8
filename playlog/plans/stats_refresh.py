"""Incrementally refresh the song statistics without recomputing them from all performances.

The statistics are rolled up from the tally table, which holds play counts by song, title, date and
combination of slots. Its size depends on the number of songs and dates, not on the number of shows.
Counts are additive, so a correction subtracts the affected show's old counts and adds its new ones.
Gaps are not stored with the play counts, so adding a date requires no changes to older rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.ids import with_numeric_ids, with_text_ids
from playlog.models.setlists import is_stats_eligible
from playlog.models.songs import PLAY_COUNT_KEY, stats_from_play_counts, to_play_counts
from playlog.models.staging import stage
from playlog.operators.calendar import date_gaps
from playlog.operators.grouping import aggregate, first_per_key
from playlog.operators.joins import filter_by_keys
from playlog.operators.merge import replace_by_key, union_all
from playlog.schemas import TABLE_SCHEMAS
from playlog.session import create_literal_df
from playlog.sources.snapshots import (
    LAST_RECORD_FIRST,
    complete_runs,
    page_status,
    resource_records,
)
from playlog.storage.scratch import materialize
from playlog.storage.warehouse import Batch, Transaction, Warehouse

PERFORMANCES_TABLE = "raw_setlists"
TALLIED_PERFORMANCES_TABLE = "tallied_performances"
TALLY_TABLE = "song_tally"
STATS_TABLE = "song_stats"
TALLY_VERSION_KEY = "song_tally_source"


def empty_stats(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the song statistics schema."""
    return _compute_stats(
        to_play_counts(
            _select_stats_inputs(
                create_literal_df(spark, [], TABLE_SCHEMAS[PERFORMANCES_TABLE])
            )
        )
    )


def store_stats(warehouse: Warehouse) -> None:
    """Rebuild the play counts and statistics from all stored performances, unless they are up to date."""
    with warehouse.transaction() as transaction:
        version = transaction.version(PERFORMANCES_TABLE)
        if warehouse.state(TALLY_VERSION_KEY) != version:
            batch = _stage_stats_inputs(
                warehouse,
                warehouse.read(PERFORMANCES_TABLE, TABLE_SCHEMAS[PERFORMANCES_TABLE]),
            )
            transaction.replace(TALLIED_PERFORMANCES_TABLE, batch)
            transaction.set_state(TALLY_VERSION_KEY, version)
            _store_tally(transaction, to_play_counts(warehouse.scan(batch)))


def refresh_from_snapshot(warehouse: Warehouse, responses: DataFrame) -> None:
    """Upsert the latest complete run's performances and update the statistics.

    Records are deduplicated to the last one per parseable uniqueid. If another job has changed the stored
    performances since the play counts were computed, the counts are rebuilt first.
    """
    store_stats(warehouse)
    pages = materialize(page_status(responses))
    records = resource_records(responses, pages, "setlists", complete_runs(pages)[-1:])
    valid = with_numeric_ids(records, "uniqueid").filter("uniqueid IS NOT NULL")
    latest = first_per_key(valid, ["uniqueid"], LAST_RECORD_FIRST).drop(
        "run_no", "page_no", "record_no"
    )
    with warehouse.transaction() as transaction:
        batch = warehouse.stage(PERFORMANCES_TABLE, with_text_ids(latest, "uniqueid"))
        transaction.merge(PERFORMANCES_TABLE, batch, ["uniqueid"])
        transaction.set_state(
            TALLY_VERSION_KEY, transaction.version(PERFORMANCES_TABLE)
        )
        apply_performances(transaction, warehouse.scan(batch))


def apply_performances(transaction: Transaction, raw: DataFrame) -> None:
    """Update the statistics with new or corrected raw performances, one per uniqueid.

    Only the shows affected by the batch are read and have their flags recomputed. A correction can move a
    row to a different show, so both its old and new shows count as affected.
    """
    warehouse = transaction.warehouse
    batch = _stage_stats_inputs(warehouse, raw)
    incoming = warehouse.scan(batch)
    if TALLIED_PERFORMANCES_TABLE in warehouse.tables():
        stored = warehouse.read(TALLIED_PERFORMANCES_TABLE)
        affected = (
            filter_by_keys(stored, incoming, "unique_id")
            .unionByName(incoming)
            .filter("show_date IS NOT NULL")
        )
        before = materialize(
            filter_by_keys(
                stored, materialize(affected.select("show_id").distinct()), "show_id"
            )
        )
        partial_counts = [
            warehouse.read(TALLY_TABLE),
            to_play_counts(before).selectExpr(*PLAY_COUNT_KEY, "-plays AS plays"),
            to_play_counts(replace_by_key(before, incoming, ["unique_id"])),
        ]
    else:
        partial_counts = [to_play_counts(incoming)]
    transaction.merge(TALLIED_PERFORMANCES_TABLE, batch, ["unique_id"])
    _store_tally(transaction, union_all(partial_counts))


def _select_stats_inputs(raw: DataFrame) -> DataFrame:
    """Select the typed columns that the statistics depend on. Ineligible rows get a null ``show_date``."""
    eligible_date = F.when(
        is_stats_eligible(raw.sparkSession), F.col("show_date")
    ).alias("show_date")
    return stage(raw, "setlists").select(
        "unique_id", "show_id", eligible_date, "_set", "position", "song_id", "song"
    )


def _stage_stats_inputs(warehouse: Warehouse, raw: DataFrame) -> Batch:
    # Sort by show_id so Parquet data skipping can prune shows that a later batch does not affect.
    return warehouse.stage(
        TALLIED_PERFORMANCES_TABLE,
        _select_stats_inputs(raw).sortWithinPartitions("show_id"),
    )


def _compute_stats(play_counts: DataFrame) -> DataFrame:
    return stats_from_play_counts(play_counts, date_gaps(play_counts, "show_date"))


def _store_tally(transaction: Transaction, play_counts: DataFrame) -> None:
    warehouse = transaction.warehouse
    batch = warehouse.stage(
        TALLY_TABLE,
        aggregate(play_counts, PLAY_COUNT_KEY, plays="sum(plays)").filter("plays <> 0"),
    )
    transaction.replace(TALLY_TABLE, batch)
    transaction.replace(STATS_TABLE, _compute_stats(warehouse.scan(batch)))
