"""Alternative strategies for merging landed data into the stored tables."""

from pyspark.sql import DataFrame

from playlog.functions.ids import with_numeric_ids, with_text_ids
from playlog.functions.text import as_id, as_time
from playlog.operators.grouping import aggregate, first_per_key
from playlog.operators.joins import lookup_join
from playlog.operators.merge import (
    changed_columns_sql,
    replace_by_key,
    join_before_after,
)
from playlog.plans.user_tables import (
    ATTENDANCE_TABLE,
    USERS_TABLE,
    as_numeric_attendance,
    as_stored_attendance,
    read_user_table,
)
from playlog.schemas import (
    ATTENDANCE_DETAILS,
    ATTENDANCE_FIELDS,
    TABLE_SCHEMAS,
    USER_DETAILS,
)
from playlog.sources.responses import (
    LATEST_FIRST,
    filter_valid_responses,
    explode_records,
)
from playlog.sources.snapshots import (
    LAST_RECORD_FIRST,
    complete_runs,
    page_status,
    resource_records,
)
from playlog.sources.users import (
    HISTORY_FIELDS,
    Fetch,
    fetch_latest_responses,
    extract_attendance_rows,
    deduplicate_listing,
)
from playlog.storage.scratch import materialize
from playlog.storage.warehouse import Warehouse

APPEND_TABLE = "attendance_records"
SHOWS_TABLE = "raw_shows"
SHOWS_SCHEMA = TABLE_SCHEMAS[SHOWS_TABLE] + ", source_run INT"
SHOWS_CURSOR_KEY = "shows_cursor"


def append_attendance(warehouse: Warehouse, users: DataFrame, fetch: Fetch) -> None:
    """Overwrite the user table and append all records from each user's latest valid response.

    Records are not validated, and each is tagged with the requested ``user_id``. Not idempotent: a rerun
    appends duplicates.
    """
    with warehouse.transaction() as transaction:
        batch = warehouse.stage(USERS_TABLE, with_text_ids(users, "uid"))
        responses = fetch_latest_responses(
            with_numeric_ids(warehouse.scan(batch), "uid"), fetch, ATTENDANCE_FIELDS
        )
        records = explode_records(responses, "uid").selectExpr(
            "uid AS user_id", "record_no", "record.*"
        )
        transaction.replace(USERS_TABLE, batch)
        transaction.append(APPEND_TABLE, records)


def upsert_users(warehouse: Warehouse, listing: DataFrame) -> DataFrame:
    """Upsert the user listing by uid and return all stored users with their merge ``outcome``.

    Entries with an unparseable uid are written to the ``rejected_users`` table.
    """
    with warehouse.transaction() as transaction:
        stored = with_numeric_ids(read_user_table(warehouse, USERS_TABLE), "uid")
        merged = join_before_after(
            stored, deduplicate_listing(listing), ["uid"], USER_DETAILS
        ).selectExpr(
            "string(uid) AS uid",
            *[
                f"coalesce(after, before).{column} AS {column}"
                for column in USER_DETAILS
            ],
            """CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL THEN 'kept'
                    WHEN before <=> after THEN 'unchanged' ELSE 'updated' END AS outcome""",
        )
        batch = warehouse.stage(USERS_TABLE, merged)
        transaction.replace(USERS_TABLE, batch.without("outcome"))
        transaction.replace("rejected_users", listing.filter(f"{as_id('uid')} IS NULL"))
    return with_numeric_ids(warehouse.scan(batch), "uid")


def upsert_attendance(warehouse: Warehouse, responses: DataFrame) -> None:
    """Upsert the records of all valid responses by (uid, showid), so attendance is never deleted.

    Adds a ``response_id`` column identifying each row's source. Records without a parseable showid are
    written to the ``rejected_attendance`` table.
    """
    records = explode_records(
        filter_valid_responses(responses, HISTORY_FIELDS),
        "uid",
        "fetched_at",
        "response_id",
    )
    attendance = materialize(records.select("*", "record.*").drop("record"))
    valid = with_numeric_ids(attendance, "uid", "showid").filter("showid IS NOT NULL")
    latest = first_per_key(valid, ["uid", "showid"], f"{LATEST_FIRST}, record_no DESC")
    rejected = attendance.filter(f"{as_id('showid')} IS NULL").distinct()
    with warehouse.transaction() as transaction:
        transaction.merge(
            ATTENDANCE_TABLE,
            as_stored_attendance(latest, "response_id"),
            ["uid", "showid"],
        )
        transaction.replace("rejected_attendance", rejected)


def merge_clearing_empty(
    warehouse: Warehouse, users: DataFrame, fetch: Fetch
) -> DataFrame:
    """Replace the attendance of all ``users`` who have a valid response, even if their history is now empty.

    Returns each user's row counts before and after, with an outcome of 'cleared', 'replaced' or 'untouched'.
    """
    responses = materialize(fetch_latest_responses(users, fetch))
    fetched_uids = with_text_ids(responses.select("uid"), "uid")
    with warehouse.transaction() as transaction:
        before = read_user_table(warehouse, ATTENDANCE_TABLE)
        fetched = as_stored_attendance(extract_attendance_rows(responses))
        transaction.replace(
            ATTENDANCE_TABLE,
            replace_by_key(before, fetched, ["uid"], replaced=fetched_uids),
        )
    tagged_uids = (
        before.selectExpr("uid", "'before' AS seen")
        .union(warehouse.read(ATTENDANCE_TABLE).selectExpr("uid", "'after'"))
        .union(fetched_uids.selectExpr("uid", "'answer'"))
    )
    outcomes = aggregate(
        tagged_uids,
        ["uid"],
        rows_before="count_if(seen = 'before')",
        rows_after="count_if(seen = 'after')",
        outcome="""CASE WHEN NOT bool_or(seen = 'answer') THEN 'untouched'
                        WHEN bool_or(seen = 'after') THEN 'replaced' ELSE 'cleared' END""",
    )
    return with_numeric_ids(outcomes.filter("rows_before + rows_after > 0"), "uid")


def join_stored_and_fetched(
    attendance: DataFrame, histories: DataFrame, columns: list[str]
) -> DataFrame:
    """Join stored and fetched rows with ``join_before_after``, for users who have a fetched history."""
    fetched = materialize(histories.select(*dict.fromkeys(["uid", "showid", *columns])))
    stored = lookup_join(
        as_numeric_attendance(attendance),
        fetched.select("uid").distinct(),
        ["uid"],
        "left_semi",
    )
    return join_before_after(stored, fetched, ["uid", "showid"], columns)


def preview_attendance_changes(
    attendance: DataFrame, users: DataFrame, fetch: Fetch
) -> DataFrame:
    """Return the inserts, deletes and updates that refreshing ``users`` would make, without applying them."""
    histories = extract_attendance_rows(fetch_latest_responses(users, fetch))
    changes = join_stored_and_fetched(attendance, histories, ATTENDANCE_DETAILS).filter(
        "NOT before <=> after"
    )
    changed_columns_expr = changed_columns_sql("before", "after", ATTENDANCE_DETAILS)
    return changes.selectExpr(
        "uid",
        "showid",
        "CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete' ELSE 'update' END AS change_type",
        f"CASE WHEN before IS NOT NULL AND after IS NOT NULL THEN {changed_columns_expr} END AS changed_columns",
    )


def merge_edited_shows(warehouse: Warehouse, responses: DataFrame) -> None:
    """Upsert shows edited after the ``updated_at`` cursor, one run at a time. Backdated edits are missed.

    Each run's rows are tagged with ``source_run`` and committed atomically with the cursor.
    """
    edit_time = f"unix_micros({as_time('updated_at')})"
    state = warehouse.state(SHOWS_CURSOR_KEY)
    if state:
        cursor = state["edit_time"]
        responses = responses.filter(f"run_no > {state['run_no']}")
    else:
        cursor = (
            warehouse.read(SHOWS_TABLE, SHOWS_SCHEMA)
            .selectExpr(f"max({edit_time})")
            .first()[0]
        )

    pages = materialize(page_status(responses))
    for run_no in complete_runs(pages):
        records = with_numeric_ids(
            resource_records(responses, pages, "shows", [run_no]), "showid"
        )
        is_new = (
            f"{edit_time} IS NOT NULL" if cursor is None else f"{edit_time} > {cursor}"
        )
        edited = records.filter(f"showid IS NOT NULL AND {is_new}")
        latest = first_per_key(
            edited, ["showid"], f"{edit_time} DESC, {LAST_RECORD_FIRST}"
        )
        updates = latest.selectExpr("*", "run_no AS source_run").drop(
            "run_no", "page_no", "record_no"
        )
        with warehouse.transaction() as transaction:
            batch = warehouse.stage(
                SHOWS_TABLE,
                with_text_ids(updates, "showid"),
                newest=f"max({edit_time})",
            )
            if batch.measured["newest"] is not None:
                cursor = batch.measured["newest"]
                transaction.merge(SHOWS_TABLE, batch, ["showid"])
            transaction.set_state(
                SHOWS_CURSOR_KEY, {"run_no": run_no, "edit_time": cursor}
            )
