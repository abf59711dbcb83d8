"""Schemas for the archive's tables. The site returns every field as a string, including IDs."""

# Fields of each catalog resource. The first field is the resource's key.
RESOURCE_FIELDS = {
    "artists": ["id", "slug", "artist"],
    "shows": """
        showid showdate showyear showmonth showday artistid artist_name venueid venue city state country
        tourid tour_name exclude_from_stats setlist_notes permalink updated_at
    """.split(),
    "songs": """
        songid song slug abbr artist debut last_played times_played gap debut_permalink last_permalink
    """.split(),
    "venues": [
        "venueid",
        "venuename",
        "short_name",
        "city",
        "state",
        "country",
        "alias",
        "venuenotes",
    ],
    "setlists": """
        uniqueid showid showdate showyear artistid artist_name artist_slug songid song slug nickname set
        position transition trans_mark tracktime gap isjam isreprise isjamchart jamchart_description
        is_original exclude footnote soundcheck setlistnotes meta reviews tourid tourname tourwhen venueid
        venue city state country permalink
    """.split(),
}
RAW_TABLES = {resource: f"raw_{resource}" for resource in RESOURCE_FIELDS}

USER_DETAILS = ["username", "hometown", "bio"]
ATTENDANCE_DETAILS = ["username", "venueid", "venue", "city", "state", "artist_name"]
ATTENDANCE_FIELDS = [
    "uid",
    "username",
    "showid",
    "venueid",
    "venue",
    "city",
    "state",
    "artist_name",
]


def string_schema(columns: list[str]) -> str:
    """Return a DDL schema that types every column as STRING."""
    return ", ".join(f"`{column}` STRING" for column in columns)


TABLE_SCHEMAS = {
    **{
        RAW_TABLES[resource]: string_schema(fields)
        for resource, fields in RESOURCE_FIELDS.items()
    },
    "era_periods": string_schema(["era", "start_date", "end_date"]),
    "raw_users": string_schema(["uid", *USER_DETAILS]),
    "user_attendance": string_schema(ATTENDANCE_FIELDS),
    "user_listing": "entry_no BIGINT, " + string_schema(["uid", *USER_DETAILS]),
    "sweep_log": (
        "sweep_started_at TIMESTAMP, chunk_start_uid BIGINT, chunk_end_uid BIGINT, user_count BIGINT, "
        "sweep_completed BOOLEAN, recorded_at TIMESTAMP"
    ),
    "attendance_responses": (
        "response_id BIGINT, uid STRING, fetched_at TIMESTAMP, http_status INT, body STRING"
    ),
    "core_responses": (
        "response_id BIGINT, run_no INT, resource STRING, page_no BIGINT, fetched_at TIMESTAMP, "
        "http_status INT, body STRING"
    ),
}
