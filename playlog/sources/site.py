"""Call the site's API from the executors and land every attempt in the warehouse."""

import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlog import settings
from playlog.schemas import RESOURCE_FIELDS, USER_DETAILS
from playlog.session import create_literal_df
from playlog.sources.responses import latest_good, explode_records
from playlog.sources.users import Fetch
from playlog.storage.warehouse import Warehouse

# Takes a path relative to the API base URL and returns (status, body), or (None, None) if there was no response.
Transport = Callable[..., tuple[int | None, str | None]]

MAX_ATTEMPTS = 10
MAX_BUFFERED_BODY_CHARS = 4_000_000
ATTEMPT_SCHEMA = "request STRING, fetched_at TIMESTAMP, http_status INT, body STRING"

# Endpoint templates for all users starting at a uid, a single user's attendance, and a catalog resource.
USER_LIST_PATH = "users/uid/{}.json"
ATTENDANCE_PATH = "attendance/uid/{}.json"
RESOURCE_PATH = "%s.json"


def http_transport(base_url: str, api_key: str, timeout: float = 60.0) -> Transport:
    """Create an HTTP GET transport. The API key is only sent with the request and is never persisted."""
    auth_query = urllib.parse.urlencode({"apikey": api_key})

    def get(path: str) -> tuple[int | None, str | None]:
        url = f"{base_url.rstrip('/')}/{path}{'&' if '?' in path else '?'}{auth_query}"
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode(errors="replace")
        except (OSError, http.client.HTTPException):
            return None, None

    return get


@dataclass(frozen=True)
class Site:
    """API client with bounded concurrency and exponential backoff to avoid being permanently throttled.

    A request is retried on no response, a 429, a 5xx or a 200 without a ``data`` array, up to ``attempts`` tries in
    total. The retry delay starts at ``first_wait`` seconds and is multiplied by ``backoff`` each time.
    """

    transport: Transport
    in_flight: int = 5
    attempts: int = MAX_ATTEMPTS
    first_wait: float = 1.0
    backoff: float = 2.0
    sleep: Callable[[float], None] = time.sleep

    def call(self, requests: DataFrame, path_template: str) -> DataFrame:
        """Fetch ``path_template`` for each value of the string column ``request``, returning one row per attempt.

        Runs ``in_flight`` tasks that each send one request at a time, which bounds the load on the site
        regardless of cluster size. Every evaluation resends the requests, so write the result once. Extra
        columns of ``requests`` are passed to the transport as keyword arguments.
        """
        transport, sleep = self.transport, self.sleep
        delays = [
            None,
            *(
                self.first_wait * self.backoff**retry
                for retry in range(self.attempts - 1)
            ),
        ]
        schema = to_arrow_schema(StructType.fromDDL(ATTEMPT_SCHEMA))

        def is_terminal_response(status: int | None, body: str | None) -> bool:
            try:
                return (
                    isinstance(json.loads(body)["data"], list)
                    if status == 200
                    else status != 429 and status < 500
                )
            except (KeyError, TypeError, ValueError):
                return False

        def fetch_with_retries(request: str, **transport_kwargs) -> Iterator[dict]:
            for delay in delays:
                if delay:
                    sleep(delay)
                status, body = transport(
                    path_template.format(request), **transport_kwargs
                )
                yield dict(
                    zip(
                        schema.names,
                        (request, datetime.now(timezone.utc), status, body),
                        strict=True,
                    )
                )
                if is_terminal_response(status, body):
                    return

        def fetch_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer, buffered_chars = [], 0
            for request in (
                request for batch in batches for request in batch.to_pylist()
            ):
                for attempt in fetch_with_retries(**request):
                    buffer.append(attempt)
                    buffered_chars += len(attempt["request"]) + len(
                        attempt["body"] or ""
                    )
                if buffered_chars >= MAX_BUFFERED_BODY_CHARS:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_chars = [], 0
            yield pa.RecordBatch.from_pylist(buffer, schema)

        return requests.repartition(self.in_flight).mapInArrow(
            fetch_partition, ATTEMPT_SCHEMA
        )


def _land_attempts(
    warehouse: Warehouse, table: str, attempts_df: DataFrame, *request_columns: str
) -> DataFrame:
    """Append attempts to a response table with IDs above all existing ones, and return only the new rows."""
    state_key = f"last_response_id:{table}"
    with warehouse.transaction() as transaction:
        last_id = warehouse.state(state_key)
        if last_id is None:
            existing_df = warehouse.read(table, "response_id BIGINT")
            last_id = existing_df.selectExpr("coalesce(max(response_id), 0)").first()[0]
        responses = attempts_df.selectExpr(
            f"{last_id + 1} + monotonically_increasing_id() AS response_id",
            *request_columns,
            "fetched_at",
            "http_status",
            "body",
        )
        batch = warehouse.stage(table, responses, last_id="max(response_id)")
        transaction.append(table, batch)
        transaction.set_state(state_key, batch.measured["last_id"] or last_id)
    return warehouse.scan(batch)


def make_site_fetcher(warehouse: Warehouse, client: Site) -> Fetch:
    """Create a fetcher that calls the API once per user and appends the attempts to ``attendance_responses``."""

    def fetch(users: DataFrame) -> DataFrame:
        attempts_df = client.call(
            users.selectExpr("string(uid) AS request"), ATTENDANCE_PATH
        )
        return _land_attempts(
            warehouse, "attendance_responses", attempts_df, "request AS uid"
        )

    return fetch


def fetch_snapshot(
    warehouse: Warehouse,
    client: Site,
    resources: Iterable[str] = RESOURCE_FIELDS,
    limit: int | None = None,
    pages: DataFrame | None = None,
) -> int:
    """Fetch the catalog ``resources`` into ``core_responses`` as a new run, and return the run number.

    ``limit`` is applied server-side. Each resource is fetched as one response, unless ``pages`` lists the
    (resource, page_no) pairs to request from a paginated API. Loading the run truncates other resources' tables.
    """
    runs_df = warehouse.read("core_responses", "run_no INT")
    run_no = runs_df.selectExpr("coalesce(max(run_no), 0) + 1").first()[0]
    names = sorted(set(resources))
    if pages is None:
        pages = create_literal_df(
            warehouse.spark,
            [[name, None] for name in names],
            "resource STRING, page_no BIGINT",
        )
    query_string = F.concat_ws(
        "&",
        F.concat(F.lit("page="), "page_no"),
        F.lit(f"limit={limit}" if limit else None),
    )
    path = F.concat_ws(
        "?",
        F.format_string(RESOURCE_PATH, "resource"),
        F.nullif(query_string, F.lit("")),
    )
    requests = (
        pages.where(F.col("resource").isin(names))
        .withColumn("request", path)
        .drop("resource", "page_no")
    )
    _land_attempts(
        warehouse,
        "core_responses",
        client.call(requests, "{}"),
        f"{run_no} AS run_no",
        "substring_index(request, '.', 1) AS resource",
        "coalesce(try_cast(regexp_extract(request, 'page=(-?[0-9]+)') AS BIGINT), 1) AS page_no",
    )
    return run_no


def fetch_user_listing(warehouse: Warehouse, client: Site) -> DataFrame:
    """Fetch all users starting at uid 0, overwrite ``user_listing`` with the result, and return it."""
    attempts_df = client.call(
        create_literal_df(warehouse.spark, [["0"]], "request STRING"), USER_LIST_PATH
    )
    response_df = latest_good(
        _land_attempts(warehouse, "user_responses", attempts_df),
        [],
        ["uid", *USER_DETAILS],
    )
    if response_df.isEmpty():
        raise ConnectionError(
            "The site gave no usable user list; see the table user_responses"
        )
    users_df = explode_records(response_df).selectExpr(
        "bigint(record_no) AS entry_no", "record.*"
    )
    return warehouse.replace(
        "user_listing",
        users_df.repartition(
            settings.get_shuffle_partitions(warehouse.spark), "entry_no"
        ),
    )
