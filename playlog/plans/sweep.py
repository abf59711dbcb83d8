"""Resumable sweep that refetches every listed user's attendance in chunks of ascending uids.

A chunk is the unit of checkpointing: its users, attendance, log row and watermark are committed atomically.
One chunk is far too small to process efficiently on a cluster, so Spark fetches and stages a group of chunks
(a *wave*) at once, and each commit makes one more uid range of the staged files visible. Uncommitted data is
invisible to readers, and the next invocation resumes from the watermark.

Every chunk has its own commit, log timestamp and time budget check. Each wave has a fixed overhead of several
Spark jobs, so wave size grows with the number of chunks the invocation has committed, up to a limit.
No user is committed twice in one sweep, so readers treat all its waves as a single change to the stored tables.
"""

import io
import logging
import math
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from playlog import settings
from playlog.functions.ids import with_numeric_ids
from playlog.operators.grouping import aggregate
from playlog.operators.joins import range_join
from playlog.operators.running import with_running_aggregates, total
from playlog.plans.sweep_state import SweepState
from playlog.plans.user_tables import ATTENDANCE_TABLE, FetchedUsers, read_user_table
from playlog.schemas import TABLE_SCHEMAS
from playlog.session import to_arrow_table
from playlog.sources.users import Fetch, prepare_range_fetcher
from playlog.storage.files import Folder
from playlog.storage.scratch import materialize_measured, materialize_sorted
from playlog.storage.warehouse import Batch, ConflictError, Transaction, Warehouse

logger = logging.getLogger(__name__)

LOG = "sweep_log"
LOG_SCHEMA = TABLE_SCHEMAS[LOG] + ", chunk_no BIGINT"
LOG_ROWS_PER_FILE = 1_000
SAFETY_FACTOR = 1.5
FIRST_WAVE_CHUNKS = 100
WAVE_GROWTH = 4
# Maximum wave size without a time budget: larger waves save little and lose more work in a crash.
LONGEST_WAVE_CHUNKS = 2_000
# Maximum fraction of the time budget to spend on a multi-chunk wave.
WAVE_SHARE_OF_BUDGET = 0.01


class StalledSweepError(RuntimeError):
    """Raised when the stored watermark does not match the expected value after a chunk is committed."""


@dataclass(frozen=True)
class SweepLimits:
    """Chunk sizing and stop conditions for one invocation. No ``max_chunks`` or no budget means no limit.

    A crash loses at most one wave: the larger of 100 chunks and four times the chunks committed by the invocation,
    capped at 1% of the budget, or at 2,000 chunks without a budget. If fetching is expensive, set ``wave_chunks``
    to use a fixed wave size.
    """

    chunk_size: int = 500
    max_chunks: int | None = None
    budget_minutes: float | None = 100
    wave_chunks: int | None = None

    def __post_init__(self) -> None:
        if self.chunk_size < 1 or (
            self.wave_chunks is not None and self.wave_chunks < 1
        ):
            raise ValueError("chunk_size and wave_chunks must be at least 1")

    def reason_to_stop(
        self, chunks_done: int, elapsed_seconds: float, last_chunk_seconds: float
    ) -> str | None:
        """Return the limit that another chunk would exceed, if any, assuming it takes 1.5x as long as the last."""
        if self.max_chunks and chunks_done >= self.max_chunks:
            return "chunk_limit"
        if (
            self.budget_minutes
            and elapsed_seconds + SAFETY_FACTOR * last_chunk_seconds
            > self.budget_minutes * 60
        ):
            return "time_budget"
        return None

    def next_wave(
        self, chunks_done: int, elapsed_seconds: float, last_chunk_seconds: float
    ) -> int:
        """Return the next wave's size in chunks. With a time budget, this is 1 unless chunks are known to be fast."""
        max_wave_size = self.wave_chunks or max(
            FIRST_WAVE_CHUNKS, WAVE_GROWTH * chunks_done
        )
        wave_size = min(
            max_wave_size,
            self.max_chunks - chunks_done if self.max_chunks else math.inf,
        )
        if self.budget_minutes:
            available_seconds = min(
                self.budget_minutes * 60 * WAVE_SHARE_OF_BUDGET,
                self.budget_minutes * 60 - elapsed_seconds,
            )
            wave_size = min(
                wave_size,
                (
                    available_seconds // (SAFETY_FACTOR * last_chunk_seconds)
                    if last_chunk_seconds
                    else 1
                ),
            )
        elif not self.wave_chunks:
            wave_size = min(wave_size, LONGEST_WAVE_CHUNKS)
        return max(1, int(wave_size))


class SweepOutcome(NamedTuple):
    """Result of one invocation. ``ended`` is 'completed', 'chunk_limit', 'time_budget' or 'no_users'."""

    chunks: int
    ended: str


class _Chunk(NamedTuple):
    number: int
    start_uid: int | None = None
    end_uid: int | None = None
    users: int = 0


class _Wave(NamedTuple):
    """Staged users and attendance, with the ``chunks`` that are not yet committed."""

    fetched: FetchedUsers
    chunks: list[_Chunk]


class _SweepLogWriter:
    """Writes an invocation's log rows from the driver to avoid the overhead of a Spark job.

    Each row is first written to its own file. When enough accumulate, or the sweep ends, they are compacted into
    one file so that readers do not have to open a small file per chunk.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._schema = StructType.fromDDL(LOG_SCHEMA)
        self._rows, self._folder = [], self._new_folder()

    def append(
        self, transaction: Transaction, chunk: _Chunk, after: SweepState, now: datetime
    ) -> None:
        started_at = datetime.fromisoformat(after.started_at)
        row = (
            started_at,
            chunk.start_uid,
            chunk.end_uid,
            chunk.users,
            not after.is_open,
            now,
            chunk.number,
        )
        self._rows.append(row)
        if after.is_open and len(self._rows) < LOG_ROWS_PER_FILE:
            transaction.append(
                LOG,
                self._write(self._folder, chunk, [row]).filter(
                    f"chunk_no <= {chunk.number}"
                ),
            )
        else:
            compacted = self._write(self._new_folder(), chunk, self._rows)
            transaction.append(
                LOG, compacted, instead_of=Batch(self._folder.path, self._schema)
            )
            self._rows, self._folder = [], self._new_folder()

    def _new_folder(self) -> Folder:
        return Folder(self._warehouse.spark, self._warehouse.new_path(LOG))

    def _write(self, folder: Folder, last: _Chunk, rows: list[tuple]) -> Batch:
        buffer = io.BytesIO()
        pq.write_table(to_arrow_table(rows, self._schema), buffer)
        folder.write_bytes(f"chunk-{last.number}.parquet", buffer.getvalue())
        return Batch(folder.path, self._schema)


def run_sweep(
    warehouse: Warehouse,
    users: DataFrame,
    fetch: Fetch,
    limits: SweepLimits = SweepLimits(),
    clock: Callable[[], float] = time.monotonic,
    before_commit: Callable[[int], None] | None = None,
) -> SweepOutcome:
    """Resume the open sweep over the listed ``users``, or start a new one.

    ``before_commit`` is called with the chunk number before each commit, and may raise to abort the sweep.
    """
    start_time = clock()
    stored_state = SweepState.stored(warehouse)
    state = stored_state.resumed_or_fresh(datetime.now(timezone.utc))
    pending_users = materialize_sorted(
        _select_pending_users(users, state, limits), "uid"
    )
    bounds, final_chunk_no = _number_chunks(pending_users, state, limits.chunk_size)
    if final_chunk_no is None and users.isEmpty():
        return SweepOutcome(0, "no_users")

    final_chunk_no = final_chunk_no or state.chunks_completed + 1
    chunks_planned = min(
        final_chunk_no - state.chunks_completed, limits.max_chunks or math.inf
    )
    if limits.next_wave(0, 0, 0) < chunks_planned:
        fetch = prepare_range_fetcher(fetch, pending_users)

    chunks_done = 0
    last_chunk_seconds = 0.0
    wave = None
    log_writer = _SweepLogWriter(warehouse)
    while state.is_open:
        chunk_start_time = clock()
        progress = chunks_done, chunk_start_time - start_time, last_chunk_seconds
        if reason := limits.reason_to_stop(*progress):
            return SweepOutcome(chunks_done, reason)
        if not (wave and wave.chunks):
            wave_size = limits.next_wave(*progress)
            wave = _stage_wave(
                warehouse,
                pending_users,
                bounds,
                fetch,
                state.chunks_completed + 1,
                wave_size,
            )
            fetch_seconds_per_chunk = (clock() - chunk_start_time) / len(wave.chunks)
            chunk_start_time = clock()

        chunk = wave.chunks.pop(0)
        now = datetime.now(timezone.utc)
        if before_commit:
            before_commit(chunk.number)
        state = state.after_chunk(
            chunk.number, chunk.end_uid, chunk.number == final_chunk_no, now
        )
        _commit_chunk(
            warehouse, wave, log_writer, chunk, now, before=stored_state, after=state
        )
        stored_state = state
        chunks_done = chunks_done + 1
        last_chunk_seconds = fetch_seconds_per_chunk + clock() - chunk_start_time
        logger.info(
            "Swept chunk %d, which is %d of %d in this invocation",
            chunk.number,
            chunks_done,
            chunks_planned,
        )
    return SweepOutcome(chunks_done, "completed")


def _select_pending_users(
    users: DataFrame, state: SweepState, limits: SweepLimits
) -> DataFrame:
    """Select the users above the watermark that this invocation needs to sort.

    With a small chunk limit, take only the users in those chunks, plus one to detect whether more chunks remain.
    This top-N query sends each partition's smallest uids to a single task, so larger limits use the full sort.
    """
    remaining = users.filter(f"uid > {state.watermark_uid}")
    spark = users.sparkSession
    max_users = (limits.max_chunks or 0) * limits.chunk_size
    if (
        0
        < max_users * settings.get_shuffle_partitions(spark)
        <= settings.rows_per_task(spark)
    ):
        return remaining.orderBy("uid").limit(max_users + 1)
    return remaining


def _number_chunks(
    users: DataFrame, state: SweepState, chunk_size: int
) -> tuple[DataFrame, int | None]:
    """Split the remaining ``users`` into chunks. Return the materialized bounds and the last ``chunk_no``, if any."""
    ranked = with_running_aggregates(
        users.select("uid"), [], ["uid"], place=total("1L")
    )
    numbered = ranked.selectExpr(
        "*", f"{state.chunks_completed + 1} + place DIV {chunk_size} AS chunk_no"
    )
    chunks = aggregate(
        numbered,
        ["chunk_no"],
        start_uid="min(uid)",
        end_uid="max(uid)",
        users="count(*)",
    )
    bounds, metrics = materialize_measured(chunks, final_chunk="max(chunk_no)")
    return bounds, metrics["final_chunk"]


def _stage_wave(
    warehouse: Warehouse,
    pending_users: DataFrame,
    bounds: DataFrame,
    fetch: Fetch,
    first: int,
    length: int,
) -> _Wave:
    wave_bounds = bounds.filter(
        f"chunk_no BETWEEN {first} AND {first + length - 1}"
    ).collect()
    # If the remaining accounts were closed since the last invocation, an empty chunk ends the sweep.
    chunks = sorted(_Chunk(*row) for row in wave_bounds) or [_Chunk(first)]
    users = pending_users.filter(
        pending_users["uid"].between(chunks[0].start_uid, chunks[-1].end_uid)
    )
    return _Wave(FetchedUsers.stage(warehouse, users, fetch), chunks)


def _commit_chunk(
    warehouse: Warehouse,
    wave: _Wave,
    log_writer: _SweepLogWriter,
    chunk: _Chunk,
    now: datetime,
    before: SweepState,
    after: SweepState,
) -> None:
    is_last_in_wave = not wave.chunks
    with warehouse.transaction() as transaction:
        if SweepState.stored(warehouse) != before:
            raise ConflictError("Another invocation is working on the sweep")
        wave.fetched.merge(
            transaction,
            through_uid=None if is_last_in_wave else chunk.end_uid,
            series=after.started_at,
        )
        log_writer.append(transaction, chunk, after, now)
        after.save(transaction)
    committed_state = SweepState.stored(warehouse)
    if committed_state != after:
        raise StalledSweepError(
            f"Chunk {chunk.number} should have led to {after}, but found {committed_state}"
        )


def chunk_report(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Return the chunks the latest sweep committed to ``warehouse``, with current attendance counts for ``users``."""
    log = warehouse.read(LOG, LOG_SCHEMA)
    started_at = SweepState.stored(warehouse).started_at
    chunks = log.filter(
        f"chunk_no IS NOT NULL AND sweep_started_at = try_cast('{started_at}' AS TIMESTAMP)"
    )
    attendance_counts = aggregate(
        read_user_table(warehouse, ATTENDANCE_TABLE), ["uid"], marks="count(*)"
    )
    listed_counts = with_numeric_ids(attendance_counts, "uid").join(
        users, "uid", "left_semi"
    )
    counts_with_chunk = range_join(
        listed_counts, "uid", chunks, "chunk_start_uid", "chunk_end_uid"
    )
    return chunks.join(
        aggregate(counts_with_chunk, ["chunk_no"], marks="sum(marks)"),
        "chunk_no",
        "left",
    ).selectExpr(
        "chunk_no",
        "chunk_start_uid",
        "chunk_end_uid",
        "user_count",
        "sweep_completed",
        "CASE WHEN NOT sweep_completed THEN chunk_end_uid END AS watermark_uid",
        "coalesce(marks, 0) AS attendance_rows",
    )
