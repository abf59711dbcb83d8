"""User and attendance tables, and the stage-and-merge step shared by all user load modes.

Attendance has no timestamp column, so it cannot be loaded incrementally by row. It is loaded per user instead: a
fetched history replaces all of that user's rows, which also deletes shows the user has unmarked. An empty or
missing history leaves the existing rows unchanged.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from playlog.functions.ids import with_numeric_ids, with_text_ids
from playlog.schemas import (
    ATTENDANCE_DETAILS,
    ATTENDANCE_FIELDS,
    TABLE_SCHEMAS,
    USER_DETAILS,
)
from playlog.sources.users import Fetch, fetch_latest_responses, extract_attendance_rows
from playlog.storage.warehouse import Batch, Transaction, Warehouse

USERS_TABLE = "raw_users"
ATTENDANCE_TABLE = "user_attendance"


@dataclass(frozen=True)
class FetchedUsers:
    """A batch of users and their attendance histories, staged in the warehouse but not yet committed."""

    users: Batch
    attendance: Batch

    @classmethod
    def stage(
        cls, warehouse: Warehouse, users: DataFrame, fetch: Fetch
    ) -> "FetchedUsers":
        """Stage the users once, then fetch and stage attendance for the staged rows."""
        user_rows = with_text_ids(users.select("uid", *USER_DETAILS), "uid")
        staged = warehouse.stage(
            USERS_TABLE, user_rows, users="count(*)", max_uid="max(bigint(uid))"
        )
        attendance = extract_attendance_rows(
            fetch_latest_responses(
                with_numeric_ids(warehouse.scan(staged), "uid"), fetch
            )
        )
        return cls(
            staged, warehouse.stage(ATTENDANCE_TABLE, as_stored_attendance(attendance))
        )

    def merge(
        self,
        transaction: Transaction,
        through_uid: int | None = None,
        series: str | None = None,
    ) -> None:
        """Merge the staged batches into the target tables, up to and including ``through_uid`` if given.

        Batches merged under the same ``series`` must cover disjoint sets of users.
        """
        uid_filter = None if through_uid is None else f"bigint(uid) <= {through_uid}"
        transaction.merge(
            USERS_TABLE, self.users.filter(uid_filter).part_of(series), ["uid"]
        )
        transaction.merge(
            ATTENDANCE_TABLE,
            self.attendance.filter(uid_filter).part_of(series),
            ["uid"],
        )


def as_stored_attendance(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert attendance rows to the storage schema, casting numeric ids to strings."""
    return with_text_ids(df.select(*ATTENDANCE_FIELDS, *extra_columns), "uid", "showid")


def as_numeric_attendance(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast stored attendance ids back to numbers; the inverse of ``as_stored_attendance``."""
    return with_numeric_ids(
        df.select("uid", "showid", *ATTENDANCE_DETAILS, *extra_columns), "uid", "showid"
    )


def read_user_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Read one of the user tables, returning an empty DataFrame before the first load."""
    return warehouse.read(table, TABLE_SCHEMAS[table])


def aggregate_by_stored_uid(
    warehouse: Warehouse, table: str, /, **aggregations: str
) -> DataFrame:
    """Compute SQL aggregates over one of the user tables, grouped by the raw stored ``uid``."""
    return warehouse.summarise(table, TABLE_SCHEMAS[table], ["uid"], **aggregations)


def get_max_uid(users: DataFrame) -> int | None:
    return with_numeric_ids(users, "uid").selectExpr("max(uid)").first()[0]
