"""The command line. Every command ends with status 0 on success, so a scheduler can chain them."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from playlog.analytics import queries as analytics_queries
from playlog.models import queries as model_queries
from playlog.models.facts import attendee_setlists, read_plays
from playlog.monitoring import queries as monitoring_queries
from playlog.plans import (
    build,
    core_load,
    evolving_load,
    feed,
    merges,
    stats_refresh,
    user_load,
    user_queries,
)
from playlog.plans import queries as job_queries
from playlog.plans.publish import LOADED_TABLES, publish
from playlog.plans.sweep import SweepLimits
from playlog.predictions import queries as prediction_queries
from playlog.quality import queries as quality_queries
from playlog.quality.quarantine import quarantine
from playlog.schemas import RAW_TABLES, RESOURCE_FIELDS
from playlog.session import build_session, clone_session
from playlog.sources import queries as source_queries
from playlog.sources import site
from playlog.sources.tables import import_tables, read_raw_tables, read_table
from playlog.sources.users import make_landed_fetcher, listed_uids, listed_users
from playlog.storage.export import TARGET_FILE_BYTES, export_json
from playlog.storage.publication import Publication
from playlog.storage.warehouse import Warehouse
from playlog.streaming import catalogue as catalogue_streams
from playlog.streaming import queries as stream_queries
from playlog.streaming import users as user_streams
from playlog.streaming.runner import run_available_now, read_landing_stream

API_KEY_VARIABLE = "PLAYLOG_API_KEY"
API_CLIENT_SETTINGS = {
    "in_flight": "calls at a time",
    "attempts": "attempts per call",
    "first_wait": "seconds before the second attempt",
    "backoff": "the factor by which each wait is longer than the last",
}
MERGE_TYPES = (
    "users",
    "attendance",
    "attendance-clearing",
    "attendance-append",
    "shows",
    "performances",
)
QUERY_MODULES = [
    source_queries,
    job_queries,
    user_queries,
    model_queries,
    quality_queries,
    monitoring_queries,
    analytics_queries,
    prediction_queries,
    stream_queries,
]
# Each streaming job and the tables whose landing folders it follows.
STREAMING_JOBS = {
    "song-stats": (catalogue_streams.song_stats_job, ["raw_setlists"]),
    "show-updates": (catalogue_streams.show_updates_job, ["core_responses"]),
    "song-listens": (catalogue_streams.song_listens_job, ["user_attendance"]),
    "attendance": (user_streams.attendance_merge_job, ["attendance_responses"]),
    "first-sync": (
        user_streams.first_sync_job,
        ["user_listing", "attendance_responses"],
    ),
    "fetch-health": (user_streams.fetch_health_job, ["attendance_responses"]),
    "sweep-runs": (user_streams.sweep_runs_job, ["sweep_log"]),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of all ``QUERY_MODULES``, by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


class Commands:
    """One method per command. A method that can fail without an exception returns False when it does."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options
        self.data_dir = options.data or options.warehouse
        self.warehouse = (
            Warehouse(spark, options.warehouse) if options.warehouse else None
        )

    def _input(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def _fetch_landed(self, users: DataFrame) -> DataFrame:
        return make_landed_fetcher(self._input("attendance_responses"))(users)

    def _site(self) -> site.Site:
        transport = site.http_transport(self.options.site, os.environ[API_KEY_VARIABLE])
        return site.Site(
            transport,
            **{name: getattr(self.options, name) for name in API_CLIENT_SETTINGS},
        )

    def _target(self) -> Publication:
        return Publication(
            self.spark, self.options.target or f"{self.warehouse.root}/published"
        )

    def _build_options(self) -> dict:
        return {
            name: getattr(self.options, name)
            for name in ("era_file", "eras_from_file", "strict")
        }

    def adopt(self) -> None:
        """Start a warehouse from tables that were loaded elsewhere."""
        import_tables(self.warehouse, self.data_dir, *RAW_TABLES.values())
        user_load.import_user_tables(self.warehouse, self.data_dir, with_log=True)

    def fetch(self) -> None:
        """Land a new catalogue snapshot and today's user list from the site."""
        run_no = site.fetch_snapshot(
            self.warehouse, self._site(), self.options.resources, self.options.limit
        )
        print("Landed run", run_no)
        site.fetch_user_listing(self.warehouse, self._site())

    def load_core(self) -> bool:
        """Replace the five raw catalogue tables with the newest complete snapshot."""
        run_no = core_load.load_core(
            self.warehouse, self._input("core_responses"), self.options.limit
        )
        self.warehouse.read(core_load.FAILED_PAGES).show(truncate=False)
        print(
            "No new run is complete"
            if run_no is None
            else f"The tables hold run {run_no}"
        )
        return run_no is not None

    def load_all_fields(self) -> bool:
        """Load the catalogue and refresh all attendance, keeping undeclared and nested fields."""
        session = clone_session(self.spark, evolving_load.CASE_SENSITIVE_CONF)
        exact = Commands(session, self.options)
        succeeded = evolving_load.load_catalogue(
            exact.warehouse, exact._input("core_responses")
        )
        users = listed_users(exact._input("user_listing"))
        evolving_load.refresh_attendance(exact.warehouse, users, exact._fetch_landed)
        return succeeded

    def load_users(self) -> None:
        """Load new users, refresh or sweep all of them, or show where the loads stand."""
        options = self.options
        fetch = (
            site.make_site_fetcher(self.warehouse, self._site())
            if options.site
            else self._fetch_landed
        )
        # Calls to the site are too precious to lose more than a chunk of them in a crash.
        wave_chunks = options.wave_chunks or (
            1 if options.site else SweepLimits.wave_chunks
        )
        limits = SweepLimits(
            options.chunk_size, options.max_chunks, options.time_budget, wave_chunks
        )
        listing = self._input("user_listing")
        summary = user_load.load_users(
            self.warehouse,
            listing,
            fetch,
            options.mode,
            not options.off,
            options.limit,
            limits,
        )
        if options.reclaim:
            self.warehouse.reclaim()
        print(json.dumps(summary, default=str))

    def merge(self) -> None:
        """Merge what was landed into one stored table, by key or by cursor."""
        warehouse, read = self.warehouse, self._input
        match self.options.what:
            case "users":
                merges.upsert_users(warehouse, read("user_listing")).groupBy(
                    "outcome"
                ).count().show()
            case "attendance":
                merges.upsert_attendance(warehouse, read("attendance_responses"))
            case "attendance-clearing":
                merges.merge_clearing_empty(
                    warehouse, listed_uids(read("user_listing")), self._fetch_landed
                )
            case "attendance-append":
                merges.append_attendance(
                    warehouse, listed_users(read("user_listing")), self._fetch_landed
                )
            case "shows":
                merges.merge_edited_shows(warehouse, read("core_responses"))
            case "performances":
                stats_refresh.refresh_from_snapshot(warehouse, read("core_responses"))

    def build(self) -> bool:
        """Build and test all models; fails if a test does."""
        raw = read_raw_tables(self.spark, self.data_dir)
        return _report_build(
            build.build_models(self.warehouse, raw, **self._build_options())
        )

    def nightly(self) -> bool:
        """Load, build and publish the models for dashboards; fails if the load or a test does."""
        responses = self._input("core_responses")
        limit = self.options.limit
        night = feed.run_nightly_pipeline(
            self.warehouse, responses, self._target(), limit, **self._build_options()
        )
        _report_build(night.results)
        print("The night ended", night.outcome)
        return night.outcome == "ok"

    def quarantine(self) -> None:
        """Split the raw tables into clean rows and rows with unreadable values."""
        cells = quarantine(self.warehouse, read_raw_tables(self.spark, self.data_dir))
        cells.groupBy("table_name", "column_name").count().show()

    def publish(self) -> None:
        """Make the target hold exactly the loaded tables, as plain Parquet folders."""
        publish(
            {table: self._input(table) for table in LOADED_TABLES}, self._target()
        ).show(200)

    def export(self) -> None:
        """Export who heard what as JSON documents, and print the folder."""
        paired = attendee_setlists(
            self._input("raw_setlists"), self._input("user_attendance")
        )
        export_json(
            paired, self._target(), "attendee_setlists", self.options.file_bytes
        )
        print(self._target().path("attendee_setlists"))

    def stream(self) -> None:
        """Run a streaming job on the Parquet files that land in LANDING/<table>."""
        job, tables = STREAMING_JOBS[self.options.job]
        inputs = [
            read_landing_stream(self.spark, f"{self.options.landing}/{table}", table)
            for table in tables
        ]
        if job is catalogue_streams.song_listens_job:
            inputs.append(read_plays(self.spark, self.data_dir))
        writer = job(*inputs, self.warehouse)
        if self.options.every:
            writer.trigger(processingTime=self.options.every).start().awaitTermination()
        else:
            run_available_now(writer)

    def query(self) -> None:
        """Run a named query; show its first rows, and with --warehouse store all of them."""
        name = self.options.name
        query = discover_queries()[name]
        if query.__module__ == prediction_queries.__name__:
            rows = query(self.spark, self.data_dir, self.warehouse)
        else:
            rows = query(self.spark, self.data_dir)
            rows = self.warehouse.replace(name, rows) if self.warehouse else rows
        rows.show(self.options.rows)

    def sql(self) -> None:
        """Run a Spark SQL query on the warehouse's tables and views."""
        build.register_views(self.warehouse)
        self.spark.sql(self.options.statement).show(self.options.rows)

    def tables(self) -> None:
        """List the warehouse's tables, or the folders that none of them uses any more."""
        print(
            *(
                self.warehouse.unused_folders()
                if self.options.unused
                else self.warehouse.tables()
            ),
            sep="\n",
        )


def _report_build(results: list[build.NodeResult]) -> bool:
    for node, status, row_count in results:
        print(f"{status:8}{node:36}{'' if row_count is None else row_count}")
    return build.succeeded(results)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("playlog", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(method: Callable) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            method.__name__.replace("_", "-"), help=method.__doc__
        )
        sub.set_defaults(run=method)
        is_query = method is Commands.query
        sub.add_argument(
            "--warehouse", required=not is_query, help="the warehouse to write to"
        )
        sub.add_argument(
            "--data",
            required=is_query,
            help="where the input tables are; default: the warehouse",
        )
        sub.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark or playlog setting",
        )
        return sub

    for method in (Commands.adopt, Commands.quarantine, Commands.load_all_fields):
        command(method)
    site_help = f"the API's address; its key is read from ${API_KEY_VARIABLE}"
    fetch = command(Commands.fetch)
    export = command(Commands.export)
    fetch.add_argument("--site", required=True, help=site_help)
    fetch.add_argument(
        "--resources", nargs="+", choices=RESOURCE_FIELDS, default=list(RESOURCE_FIELDS)
    )
    fetch.add_argument(
        "--limit", type=int, help="ask the site for only this many records per resource"
    )
    command(Commands.merge).add_argument("what", choices=MERGE_TYPES)
    export.add_argument("--file-bytes", type=int, default=TARGET_FILE_BYTES)
    command(Commands.tables).add_argument("--unused", action="store_true")

    core, models, nightly = map(
        command, (Commands.load_core, Commands.build, Commands.nightly)
    )
    command(Commands.publish).add_argument(
        "--target", required=True, help="the shared folder to fill"
    )
    for sub in (nightly, export):
        sub.add_argument(
            "--target",
            help="the folder for outside readers; default: published, in the warehouse",
        )
    for sub in (core, nightly):
        sub.add_argument(
            "--limit", type=int, help="load only this many records per resource"
        )
    for sub in (models, nightly):
        sub.add_argument(
            "--era-file", help="a CSV file of era,start_date,end_date to load"
        )
        sub.add_argument(
            "--eras-from-file",
            action="store_true",
            help="use its eras in the setlist report",
        )
        sub.add_argument(
            "--strict", action="store_true", help="stop on an unreadable raw value"
        )

    users = command(Commands.load_users)
    users.add_argument("--mode", choices=user_load.MODES, default="daily")
    users.add_argument(
        "--off", action="store_true", help="do nothing, without changing the schedule"
    )
    users.add_argument(
        "--limit", type=int, help="consider only this many of the oldest accounts"
    )
    users.add_argument("--site", help=f"{site_help}; default: use the landed responses")
    users.add_argument("--chunk-size", type=int, default=SweepLimits.chunk_size)
    users.add_argument(
        "--max-chunks", type=int, help="stop the sweep after this many chunks"
    )
    users.add_argument(
        "--time-budget",
        type=float,
        default=SweepLimits.budget_minutes,
        metavar="MINUTES",
    )
    users.add_argument(
        "--wave-chunks", type=int, help="how many chunks to fetch at once"
    )
    users.add_argument(
        "--reclaim",
        action="store_true",
        help="at the end, remove what this run wrote and superseded",
    )
    for sub in (fetch, users):
        for name, meaning in API_CLIENT_SETTINGS.items():
            default = getattr(site.Site, name)
            sub.add_argument(
                f"--{name.replace('_', '-')}",
                type=type(default),
                default=default,
                help=meaning,
            )

    stream = command(Commands.stream)
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument("--landing", required=True)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    query = command(Commands.query)
    sql = command(Commands.sql)
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="see below"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:32}{run.__doc__.splitlines()[0]}"
        for name, run in discover_queries().items()
    )
    sql.add_argument("statement")
    for sub in (query, sql):
        sub.add_argument("--rows", type=int, default=20, help="how many rows to show")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playlog").setLevel(logging.INFO)
    spark = build_session(conf=dict(setting.split("=", 1) for setting in options.conf))
    return 1 if options.run(Commands(spark, options)) is False else 0
