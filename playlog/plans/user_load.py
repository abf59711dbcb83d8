"""User ingestion and its load modes.

The daily incremental load only picks up new accounts, so it misses attendance that existing users add later. A
full refresh or a sweep captures those changes. Neither advances the daily cursor, and the daily load never
modifies the sweep state.
"""

import logging

from pyspark.sql import DataFrame

from playlog.plans.sweep import LOG, SweepLimits, run_sweep
from playlog.plans.sweep_state import SweepState, sweep_status
from playlog.plans.user_tables import (
    ATTENDANCE_TABLE,
    USERS_TABLE,
    FetchedUsers,
    get_max_uid,
)
from playlog.sources.tables import import_tables
from playlog.sources.users import Fetch, listed_users
from playlog.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

CURSOR_KEY = "daily_cursor"
MODES = ("daily", "refresh", "sweep", "status")


def import_user_tables(
    warehouse: Warehouse, data_dir: str, with_log: bool = False
) -> None:
    """Import externally loaded user tables and set the daily cursor to their highest uid.

    If ``with_log`` is set, also import the sweep log so that an unfinished sweep can be resumed.
    """
    import_tables(
        warehouse, data_dir, USERS_TABLE, ATTENDANCE_TABLE, *([LOG] if with_log else [])
    )
    with warehouse.transaction() as transaction:
        transaction.set_state(CURSOR_KEY, get_max_uid(warehouse.read(USERS_TABLE)))
        if with_log:
            SweepState.from_log(warehouse.read(LOG)).save(transaction)


def load_daily(warehouse: Warehouse, users: DataFrame, fetch: Fetch) -> int:
    """Merge the ``users`` above the cursor, advance it in the same commit, and return the number loaded."""
    with warehouse.transaction() as transaction:
        cursor = warehouse.state(CURSOR_KEY)
        fetched = FetchedUsers.stage(
            warehouse,
            users if cursor is None else users.filter(f"uid > {cursor}"),
            fetch,
        )
        metrics = fetched.users.measured
        if metrics["users"] or cursor is None:
            fetched.merge(transaction)
            transaction.set_state(CURSOR_KEY, metrics["max_uid"])
    return metrics["users"]


def refresh_all(warehouse: Warehouse, users: DataFrame, fetch: Fetch) -> int:
    """Merge all listed ``users`` in a single commit and return the number loaded."""
    with warehouse.transaction() as transaction:
        fetched = FetchedUsers.stage(warehouse, users, fetch)
        fetched.merge(transaction)
    return fetched.users.measured["users"]


def load_users(
    warehouse: Warehouse,
    listing: DataFrame,
    fetch: Fetch,
    mode: str = "daily",
    enabled: bool = True,
    limit: int | None = None,
    sweep_limits: SweepLimits = SweepLimits(),
) -> dict:
    """Run the user load in one of ``MODES`` and return a summary. Loading is skipped if ``enabled`` is false.

    ``limit`` restricts the load to the oldest listed accounts and is applied before the cursor or watermark filter.
    """
    if mode not in MODES:
        raise ValueError(f"Unknown mode {mode!r}; expected one of {MODES}")
    if mode == "status":
        return (
            sweep_status(
                SweepState.stored(warehouse), warehouse.state(CURSOR_KEY), listing
            )
            .first()
            .asDict()
        )
    if not enabled:
        logger.info("The user load is switched off")
        return {}
    users = listed_users(listing, limit)
    if mode == "daily":
        return {"users_loaded": load_daily(warehouse, users, fetch)}
    if mode == "refresh":
        summary = {
            "users_loaded": refresh_all(warehouse, users, fetch),
            "ended": "completed",
        }
    else:
        summary = run_sweep(warehouse, users, fetch, sweep_limits)._asdict()
    if summary["ended"] == "completed":
        # Most stored rows are now superseded. Compact to avoid filtering them out on every read.
        warehouse.compact(USERS_TABLE, ATTENDANCE_TABLE)
    return summary
