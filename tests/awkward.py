"""Generate a small dataset with far more malformed values, ties and skew than the real archive.

All data is synthetic, including the invalid values and malformed response bodies.
"""

import json
import random

from playlog.schemas import ATTENDANCE_DETAILS, RESOURCE_FIELDS, USER_DETAILS
from playlog.settings import DEFAULT_HEADLINER
from tests.support import at, envelope

EDGE_CASE_STRINGS = [
    "plain",
    "Plain",
    " plain ",
    "",
    None,
    "*",
    "?",
    'a "b", \\c',
    "two\nlines\t",
    "é",
    "é",
    "ｚ",
    "😀",
]
BAD_NUMBERS = [None, "", "?", "1.0", "7\t", "\n7", "٣", "1e2", "9" * 20, "- 1"]
BAD_DATES = [
    None,
    "",
    "1993",
    "1993-00-00",
    "0000-00-00",
    "2021-02-30",
    "2021-3-4",
    "2021-03-04x",
    "2021-03-4 ",
]
DATES = [
    f"{year}-{day}"
    for year in (1998, 2003, 2019, 2020, 2022)
    for day in ("01-01", "06-15", "12-31")
]
SHOW_IDS = [*range(1, 40), 3_999_999_999]
HOT_SHOW, HOT_SONG, HOT_USER = SHOW_IDS[-1], 5, 9


class RandomValueGenerator(random.Random):
    def sometimes(self, default, alternatives, probability=0.08):
        return self.choice(alternatives) if self.random() < probability else default

    def number(self, value):
        return self.sometimes(
            self.sometimes(str(value), [f" {value} ", f"00{value}", f"+{value}"]),
            BAD_NUMBERS,
        )

    def date(self, day):
        return self.sometimes(
            self.sometimes(day, [f" {day} ", f"{day} 20:00:00", f"{day}T20:00"]),
            BAD_DATES,
        )

    def flag(self, default):
        return self.sometimes(
            default, ["1", "TRUE", " no ", "F", "y", "2", "on", "", None], 0.2
        )

    def texts(self, fields):
        return {
            field: self.sometimes("plain", EDGE_CASE_STRINGS, 0.3) for field in fields
        }


def _show_date(show_id):
    return DATES[show_id % len(DATES)]


def _generate_setlist_row(rng, unique_id, show_id, song_id, position):
    default_set = "1" if position < 5 else "2" if position < 10 else "e"
    return rng.texts(RESOURCE_FIELDS["setlists"]) | {
        "uniqueid": str(unique_id),
        "showid": rng.number(show_id),
        "showdate": rng.date(rng.sometimes(_show_date(show_id), DATES, 0.03)),
        "songid": rng.number(song_id),
        "song": rng.sometimes(
            f"Title {song_id}", [*EDGE_CASE_STRINGS, f" TITLE {song_id + 1}"], 0.05
        ),
        "set": rng.sometimes(default_set, ["E", "e2", "3", "?", "", None], 0.15),
        "position": rng.number(
            rng.sometimes(position, [1, 0, -2, 40, 2**31 - 1, 2**31])
        ),
        "artistid": rng.number(rng.sometimes(1, [2, 99], 0.3)),
        "artist_name": rng.sometimes(
            DEFAULT_HEADLINER, [DEFAULT_HEADLINER.lower(), "Other", None]
        ),
        "exclude": rng.flag("0"),
        "is_original": rng.flag("1"),
        "isjamchart": rng.flag("0"),
        "trans_mark": rng.choice([" > ", "->", ", ", "", None]),
        "tracktime": rng.sometimes(
            f"{rng.randrange(30)}:{rng.randrange(60):02}",
            ["", "1:60", "1000:00", " 1:01 "],
        ),
        "tourid": rng.number(show_id % 6),
        "venueid": rng.number(show_id % 9),
    }


def _generate_setlists(rng):
    performances = [
        (show_id, rng.sometimes(rng.randrange(90), range(6), 0.4), n)
        for show_id in SHOW_IDS
        for n in range(1, 13)
    ]
    performances += [
        (
            HOT_SHOW,
            rng.sometimes(rng.randrange(90), [HOT_SONG], 0.2),
            rng.randint(1, 12),
        )
        for _ in range(400)
    ]
    performances += [
        (show_id, song_id, song_id + 1)
        for show_id in range(50, 57)
        for song_id in range(5)
    ]
    performances += [
        (show_id, song_id, song_id)
        for show_id in range(60, 64)
        for song_id in range(70, 88)
    ]
    rng.shuffle(performances)
    return [
        _generate_setlist_row(rng, unique_id, *row)
        for unique_id, row in enumerate(performances, start=1)
    ]


def _generate_show_row(rng, show_id, month):
    updated_at = f"2025-{month:02}-{rng.randint(1, 2):02} 10:00:00"
    return rng.texts(RESOURCE_FIELDS["shows"]) | {
        "showid": str(show_id),
        "showdate": rng.date(_show_date(show_id)),
        "showyear": rng.number(2000),
        "venueid": rng.number(rng.sometimes(rng.randrange(45), [1], 0.3)),
        "exclude_from_stats": rng.flag("0"),
        "updated_at": rng.sometimes(
            updated_at,
            [None, "", "2025-13-01 10:00:00", "2025-12-01", f" {updated_at} "],
            0.25,
        ),
    }


def _generate_venues(rng):
    aliases = {venue_id: str(venue_id - 1) for venue_id in range(20)}
    aliases |= {
        20: "21",
        21: "22",
        22: "20",
        23: " 22 ",
        24: "24",
        25: "999",
        26: "",
        27: None,
        28: "29",
        29: "28",
    }
    aliases |= {venue_id: "01" for venue_id in range(30, 42)}
    return [
        rng.texts(RESOURCE_FIELDS["venues"]) | {"venueid": str(v), "alias": a}
        for v, a in aliases.items()
    ]


def _generate_song_row(rng, song_id):
    return rng.texts(RESOURCE_FIELDS["songs"]) | {
        "songid": rng.number(song_id),
        "song": rng.sometimes(
            f"Title {song_id}", [f"title {song_id + 1}", " ", None], 0.4
        ),
        "last_played": rng.date(rng.choice(DATES)),
        "times_played": rng.number(rng.randrange(50)),
    }


def _generate_attendance_row(rng, uid, show_id):
    artist = rng.sometimes(DEFAULT_HEADLINER, ["Other", None], 0.2)
    return rng.texts(ATTENDANCE_DETAILS) | {
        "uid": str(uid),
        "showid": str(show_id),
        "artist_name": artist,
    }


def _generate_shows_by_user(rng):
    shows_by_user = {
        uid: {*rng.sample(SHOW_IDS[:22], rng.randint(1, 14))}
        for uid in rng.sample(range(1_000), 90)
    }
    shows_by_user = {
        uid: shows | {rng.sometimes(777, [HOT_SHOW], 0.8)}
        for uid, shows in shows_by_user.items()
    }
    shows_by_user |= {uid: set(range(25, 34)) for uid in range(20, 28)}
    shows_by_user |= {uid: {uid + 100, uid + 101} for uid in range(30, 34)} | {
        34: {130, 1},
        35: {500},
    }
    return shows_by_user | {
        HOT_USER: {*SHOW_IDS, *range(50, 64)},
        10: {*SHOW_IDS[5:], *range(50, 60)},
        11: set(SHOW_IDS[:25]),
    }


def _generate_request_attempts(rng, request, make_records, must_succeed):
    """Generate one or more attempts for a request, calling ``make_records`` for a fresh payload each time."""
    attempts = []
    for is_last in [False] * rng.randrange(3) + [True]:
        items = make_records()
        if rng.random() < 0.15:
            items.insert(
                rng.randint(0, len(items)),
                rng.choice([None, 7, "text", '{"showid":"1"}', [{}]]),
            )
        body = rng.sometimes(
            envelope(items),
            [json.dumps({"data": items}, indent=1, ensure_ascii=False)],
            0.3,
        )
        failures = [
            (429, envelope([])),
            (503, "<html>"),
            (None, None),
            (None, body),
            (404, body),
            (200, None),
        ]
        failures += [
            (200, bad_body)
            for bad_body in (
                body[:-1],
                body[:40],
                body + "}",
                f"[{body}]",
                '{"data":null}',
                "",
            )
        ]
        status, text = rng.sometimes(
            (200, body), failures, 0 if is_last and must_succeed else 0.4
        )
        attempts.append(
            request
            | {
                "fetched_at": at(rng.randrange(8) * 5),
                "http_status": status,
                "body": text,
            }
        )
    return attempts


def _build_landing_rows(rng, attempts):
    rng.shuffle(attempts)
    rows = [
        attempt | {"response_id": response_id}
        for response_id, attempt in enumerate(attempts)
    ]
    return rows + rng.sample(rows, len(rows) // 8)


def _generate_attendance_responses(rng, existing_rows):
    def generate_history(uid):
        records = [
            rng.sometimes(row, [_generate_attendance_row(rng, 1, row["showid"])], 0.2)
            for row in existing_rows
            if row["uid"] == uid
        ]
        records = records[rng.randrange(2) :] + [
            _generate_attendance_row(rng, uid, show_id)
            for show_id in rng.choices(SHOW_IDS, k=3)
        ]
        records = [
            r | {"showid": rng.sometimes(rng.number(r["showid"]), [int(r["showid"])])}
            for r in records
        ]
        return rng.sometimes(records, [[], [{}]], 0.25)

    uids = sorted({row["uid"] for row in existing_rows})[::2] + [
        str(uid) for uid in range(0, 1_300, 23)
    ]
    attempts = [
        a
        for uid in uids
        for a in _generate_request_attempts(
            rng, {"uid": uid}, lambda: generate_history(uid), False
        )
    ]
    attempts += [
        {"uid": "1", "fetched_at": at(60 + i), "http_status": 429, "body": ""}
        for i in range(60)
    ]
    return _build_landing_rows(rng, attempts)


def _generate_core_responses(rng, setlists):
    def generate_setlists_page(page_no):
        rows = rng.sample(setlists[page_no * 30 :][:30], 26)
        rows = [
            rng.sometimes(r, [_generate_setlist_row(rng, r["uniqueid"], 3, 1, 5)], 0.2)
            for r in rows
        ]
        new_row = _generate_setlist_row(rng, 5_000 + page_no, 70, 2, 1) | {
            "showdate": "2024-01-01"
        }
        return rows + [
            new_row,
            new_row | {"uniqueid": f"0{rows[0]['uniqueid']}"},
            new_row | {"uniqueid": f"?{page_no}"},
        ]

    def generate_shows_page(run_no):
        rows = [
            _generate_show_row(rng, show_id, 5 + rng.randint(0, run_no))
            for show_id in rng.choices(range(50), k=20)
        ]
        schema_drift = {
            "showyear": 2000 + run_no,
            f"extra {run_no}": rng.choice([1.5, True, {}, [], None]),
        }
        return [
            row | schema_drift | {"showid": rng.number(row["showid"])} for row in rows
        ]

    record_factories = {
        "artists": lambda run_no, page_no: [
            {"id": "1"},
            {"id": 1},
            {"id": None},
            {"ID": "2", "id": ""},
        ],
        "shows": lambda run_no, page_no: generate_shows_page(run_no),
        "songs": lambda run_no, page_no: [
            _generate_song_row(rng, song_id)
            for song_id in rng.choices(range(5), k=page_no % 3)
        ],
        "venues": lambda run_no, page_no: [],
        "setlists": lambda run_no, page_no: generate_setlists_page(page_no),
        "tours": lambda run_no, page_no: [{"tourid": "1"}],
    }
    attempts = []
    for run_no in range(1, 6):
        for resource, make_records in record_factories.items():
            for page_no in (2, 9, 10):
                request = {"run_no": run_no, "resource": resource, "page_no": page_no}
                attempts += _generate_request_attempts(
                    rng, request, lambda: make_records(run_no, page_no), True
                )
    for run_no, resource in [(3, "tours"), (5, "songs")]:
        attempts.append(
            {"run_no": run_no, "resource": resource, "page_no": 11, "fetched_at": at()}
        )
    return _build_landing_rows(rng, attempts)


def _generate_sweep_log(rng):
    rows = []
    for sweep_no, (end_uid, completed) in enumerate(
        [(2**40, True), (300, False), (900, True), (420, False)]
    ):
        start = rng.choice([0, 5])
        minute = sweep_no * 10_000
        while start <= end_uid:
            end = (
                end_uid
                if start > 950
                else min(end_uid, start + rng.choice([0, 7, 15, 16, 40]))
            )
            minute += rng.choice([0, 0.001, 1, 1, 29, 30, 30.001, 95])
            chunk = {
                "chunk_start_uid": start,
                "chunk_end_uid": end,
                "user_count": 5,
                "sweep_completed": False,
            }
            timestamps = {
                "sweep_started_at": at(sweep_no * 10_000),
                "recorded_at": at(minute),
            }
            rows += [chunk | timestamps] * rng.sometimes(1, [2])
            start = rng.sometimes(end + 1, [start, max(0, start - 30), end + 9], 0.2)
        rows.append(
            rows[-1]
            | {
                "chunk_start_uid": None,
                "chunk_end_uid": None,
                "sweep_completed": completed,
            }
        )
    return rows


def generate_edge_case_tables(seed):
    rng = RandomValueGenerator(seed)
    setlists = _generate_setlists(rng)
    attendance = [
        _generate_attendance_row(rng, uid, show_id)
        for uid, shows in _generate_shows_by_user(rng).items()
        for show_id in sorted(shows)
    ]
    listed_uids = [
        *range(-2, 1_250),
        *rng.choices(range(1_250), k=100),
        *[HOT_USER] * 60,
        2**40,
    ]
    rng.shuffle(listed_uids)
    return {
        "raw_artists": [
            {"id": "1", "artist": DEFAULT_HEADLINER},
            {"id": "2", "slug": ""},
        ],
        "raw_songs": [
            _generate_song_row(rng, song_id)
            for song_id in rng.choices(range(100), k=120)
        ]
        + [{"songid": "7"}] * 2,
        "raw_venues": _generate_venues(rng),
        "raw_shows": [_generate_show_row(rng, show_id, 5) for show_id in SHOW_IDS[2:]],
        "raw_setlists": setlists,
        "era_periods": [
            dict(zip(["era", "start_date", "end_date"], values))
            for values in [
                ("1.10", "1990-01-01", "2003-06-15"),
                (' a,"b"\nc ', " 2003-06-15 ", "2020-01-01T00:00"),
                ("04", "2019-12-31", ""),
                ("04", "2019-12-31", None),
                ("", "1950-01-01", "1940-01-01"),
                ("era", "start_date", "end_date"),
                ("blank end", "1990-01-01", " "),
                (None, None, None),
            ]
        ],
        "raw_users": [
            rng.texts(USER_DETAILS) | {"uid": str(uid)}
            for uid in range(800)
            if uid % 17
        ],
        "user_attendance": attendance,
        "sweep_log": _generate_sweep_log(rng),
        "user_listing": [
            rng.texts(USER_DETAILS) | {"entry_no": n, "uid": rng.number(uid)}
            for n, uid in enumerate(listed_uids)
        ],
        "attendance_responses": _generate_attendance_responses(rng, attendance),
        "core_responses": _generate_core_responses(rng, setlists),
    }
