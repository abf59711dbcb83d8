"""Checkpoint state and status reporting for the attendance sweep."""

from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.operators.grouping import aggregate
from playlog.sources.users import listed_uids
from playlog.storage.warehouse import Transaction, Warehouse

STATE_KEY = "attendance_sweep"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class SweepState:
    """State of the latest sweep. Timestamps are ISO 8601 strings in UTC.

    While the sweep is open, every listed user up to ``watermark_uid`` has been fetched.
    """

    started_at: str | None = None
    watermark_uid: int | None = None
    chunks_completed: int = 0
    completed_at: str | None = None
    last_completed_at: str | None = None

    @classmethod
    def stored(cls, warehouse: Warehouse) -> "SweepState":
        return cls(**warehouse.state(STATE_KEY, {}))

    @classmethod
    def from_log(cls, log: DataFrame) -> "SweepState":
        """Rebuild the state from a sweep log, deduplicating replayed chunks."""
        chunks = aggregate(
            log,
            ["sweep_started_at", "chunk_start_uid", "chunk_end_uid"],
            completed="max(unix_micros(recorded_at)) FILTER (WHERE sweep_completed)",
        )
        sweeps = aggregate(
            chunks,
            ["sweep_started_at"],
            started="unix_micros(sweep_started_at)",
            reached="max(chunk_end_uid)",
            chunks="count(*)",
            completed="max(completed)",
        )
        latest_sweep, last_completed_micros = sweeps.selectExpr(
            "max(struct(started, reached, chunks, completed))", "max(completed)"
        ).first()
        if latest_sweep is None:
            return cls()
        return cls(
            started_at=_micros_to_iso(latest_sweep.started),
            watermark_uid=(
                latest_sweep.reached if latest_sweep.completed is None else None
            ),
            chunks_completed=latest_sweep.chunks,
            completed_at=_micros_to_iso(latest_sweep.completed),
            last_completed_at=_micros_to_iso(last_completed_micros),
        )

    @property
    def is_open(self) -> bool:
        return self.started_at is not None and self.completed_at is None

    def save(self, transaction: Transaction) -> None:
        transaction.set_state(STATE_KEY, asdict(self))

    def resumed_or_fresh(self, now: datetime) -> "SweepState":
        """Return this state if it has a watermark to resume from, otherwise a new state with a watermark of -1."""
        if self.watermark_uid is not None:
            return self
        return SweepState(
            now.isoformat(), watermark_uid=-1, last_completed_at=self.last_completed_at
        )

    def after_chunk(
        self, chunk_no: int, end_uid: int | None, is_final: bool, now: datetime
    ) -> "SweepState":
        next_state = replace(self, watermark_uid=end_uid, chunks_completed=chunk_no)
        if not is_final:
            return next_state
        completed_at = now.isoformat()
        return replace(
            next_state,
            watermark_uid=None,
            completed_at=completed_at,
            last_completed_at=completed_at,
        )


def _micros_to_iso(micros: int | None) -> str | None:
    return (
        None if micros is None else (EPOCH + timedelta(microseconds=micros)).isoformat()
    )


def sweep_status(
    state: SweepState, daily_cursor: int | None, listing: DataFrame
) -> DataFrame:
    """Return one row with the sweep's progress, the daily cursor, and the number of listed users pending for each."""
    uid = F.col("uid")
    watermark = F.lit(state.watermark_uid)
    cursor = F.lit(daily_cursor)
    return listed_uids(listing).agg(
        F.lit(state.started_at).cast("timestamp").alias("sweep_started_at"),
        F.lit(state.is_open).alias("is_open"),
        watermark.cast("bigint").alias("watermark_uid"),
        F.lit(state.chunks_completed).cast("bigint").alias("chunks_completed"),
        F.lit(state.last_completed_at)
        .cast("timestamp")
        .alias("last_sweep_completed_at"),
        cursor.cast("bigint").alias("daily_cursor"),
        F.count_if(uid > watermark).alias("users_remaining"),
        F.count_if(cursor.isNull() | (uid > cursor)).alias("users_new"),
    )
