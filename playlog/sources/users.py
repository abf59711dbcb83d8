"""Read the site's user listing and the attendance histories fetched for those users."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog import settings
from playlog.functions.ids import id_between, with_numeric_ids
from playlog.functions.text import as_id
from playlog.operators.grouping import first_per_key
from playlog.schemas import ATTENDANCE_DETAILS, USER_DETAILS
from playlog.sources.responses import latest_good
from playlog.storage.scratch import materialize_sorted

HISTORY_FIELDS = ["showid", *ATTENDANCE_DETAILS]
RANGE_BITS = 12

# Takes users with a numeric ``uid`` and returns their ``attendance_responses`` rows, possibly with other users' rows.
Fetch = Callable[[DataFrame], DataFrame]


def deduplicate_listing(listing: DataFrame) -> DataFrame:
    """Return the latest entry for each parseable uid, as a numeric ``uid`` and the user's details."""
    valid_entries = with_numeric_ids(listing, "uid").filter("uid IS NOT NULL")
    return first_per_key(valid_entries, ["uid"], "entry_no DESC").select(
        "uid", *USER_DETAILS
    )


def listed_users(listing: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the accounts to load (uid >= 0). ``limit`` keeps only the oldest, for a development copy."""
    users = deduplicate_listing(listing).filter("uid >= 0")
    return users.orderBy("uid").limit(limit) if limit else users


def listed_uids(listing: DataFrame) -> DataFrame:
    """Return only the ``uid`` column of ``listed_users``."""
    return with_numeric_ids(listing.select("uid"), "uid").filter("uid >= 0").distinct()


@dataclass(frozen=True)
class _LandedFetcher:
    responses: DataFrame

    def __call__(self, users: DataFrame) -> DataFrame:
        return self.responses.filter(id_between("uid", *_uid_range(users)))


def make_landed_fetcher(responses: DataFrame) -> Fetch:
    """Create a fetcher backed by previously landed responses.

    Loads request contiguous uid ranges, which are pushed down to the scan as a filter.
    """
    return _LandedFetcher(responses)


def prepare_range_fetcher(fetch: Fetch, users: DataFrame) -> Fetch:
    """Optimize a fetcher for reading ``users`` one uid range at a time.

    Landed responses are stored in arrival order, so each range would need a full scan. They are read once here
    and staged sorted by numeric uid. Any other fetcher is returned unchanged.
    """
    if not isinstance(fetch, _LandedFetcher):
        return fetch
    responses = fetch(users).selectExpr("*", f"{as_id('uid')} AS uid_no")
    partitioned = responses.repartition(
        settings.get_shuffle_partitions(users.sparkSession),
        F.shiftright("uid_no", RANGE_BITS),
    )
    staged = materialize_sorted(partitioned, "uid_no")
    return lambda user_batch: staged.filter(
        F.col("uid_no").between(*_uid_range(user_batch))
    ).drop("uid_no")


def _uid_range(users: DataFrame) -> tuple[int | None, int | None]:
    return users.selectExpr("min(uid)", "max(uid)").first()


def get_latest_responses(
    responses: DataFrame, fields: list[str] = HISTORY_FIELDS
) -> DataFrame:
    """Return each user's latest valid response, as a numeric ``uid`` and its ``records``."""
    return latest_good(with_numeric_ids(responses, "uid"), ["uid"], fields).select(
        "uid", "records"
    )


def fetch_latest_responses(
    users: DataFrame, fetch: Fetch, fields: list[str] = HISTORY_FIELDS
) -> DataFrame:
    """Fetch responses for ``users`` and return ``get_latest_responses`` for those users only."""
    return get_latest_responses(fetch(users), fields).join(users, "uid", "left_semi")


def extract_attendance_rows(
    responses: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Explode one response per user into attendance rows, keeping the last record for each parseable showid.

    Each record is attributed to the requested uid, regardless of any uid it contains. Records are deduplicated
    within each response to avoid sorting all the rows.
    """
    index_expr = f"transform(records, (record, place) -> struct({as_id('record.showid')} AS showid, place AS place))"
    indexed = responses.withColumn("_marks", F.expr(f"sort_array({index_expr})"))
    is_last = (
        "mark.showid IS NOT NULL AND NOT mark.showid <=> get(_marks, i + 1).showid"
    )
    row_expr = "struct(mark.showid AS showid, records[mark.place] AS record)"
    explode_expr = (
        f"inline(transform(filter(_marks, (mark, i) -> {is_last}), mark -> {row_expr}))"
    )
    fields = responses.schema["records"].dataType.elementType.names
    columns = [name if name == "showid" else f"record.`{name}`" for name in fields]
    return indexed.selectExpr("uid", *passthrough_columns, explode_expr).select(
        "uid", *columns, *passthrough_columns
    )
