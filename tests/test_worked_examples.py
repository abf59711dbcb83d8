"""Test exact analyses, audits and monitors against hand-computed results on a small dataset with ties and nulls."""

from datetime import date, datetime

import pytest

from playlog.cli import discover_queries
from tests.support import (
    answer,
    at,
    make_user_listing_rows,
    marks,
    page,
    make_setlist_row,
    collect_sorted_rows,
)

D1 = date(2020, 1, 1)
D2 = date(2020, 1, 5)
D3 = date(2020, 2, 1)
D4 = date(2020, 3, 1)
_ = None


def make_play_row(*args, **overrides):
    return make_setlist_row(*args, **{"artistid": 1} | overrides)


def make_sweep_log_row(start_minute, start_uid, end_uid, user_count, recorded_minute):
    row = {
        "chunk_start_uid": start_uid,
        "chunk_end_uid": end_uid,
        "user_count": user_count,
        "sweep_completed": end_uid is None,
    }
    return row | {
        "sweep_started_at": at(start_minute),
        "recorded_at": at(recorded_minute),
    }


TABLES = {
    "raw_setlists": [
        make_play_row(
            1,
            1,
            D1,
            10,
            "1",
            1,
            trans_mark=">",
            tourid=7,
            tourname="B",
            venueid=1,
            is_original=1,
            tracktime="1:30",
        ),
        make_play_row(
            2,
            1,
            D1,
            20,
            "1",
            2,
            trans_mark="->",
            tourid=7,
            tourname="A",
            is_original=0,
            tracktime="10:00",
        ),
        make_play_row(
            10, 1, D1, 10, "1", 2, trans_mark=">", tourid=7, tracktime="long"
        ),
        make_play_row(4, 1, D1, 30, "e", 4, tourid=7) | {"song": None},
        make_play_row(5, 2, D2, 10, "1", 1, tourid=7, venueid=2),
        make_play_row(6, 2, D2, 20, "1", None, tourid=7),
        make_play_row(7, 3, D3, 30, None, 2, trans_mark=">"),
        make_play_row(8, 3, D3, 40, None, 3),
        make_play_row(9, 4, D4, 10, "1", 1, tourid=8),
        make_play_row(11, 5, D4, 10, "e", 1, artistid=2, artist_name="Guests"),
        make_play_row(12, 4, D3, 50, "1", 2, exclude=1) | {"song": " song 40 "},
    ],
    "raw_artists": [{"id": "1", "artist": "T"}],
    "raw_shows": [
        {"showid": str(show), "showdate": str(show_date), "venueid": str(venue)}
        for show, show_date, venue in [
            (1, D1, 1),
            (2, D2, 2),
            (4, D4, 9),
            (6, "1993-00-00", 3),
        ]
    ],
    "raw_venues": [
        {
            "venueid": "1",
            "alias": "0",
            "venuename": "Hall",
            "country": "US",
            "state": "VT",
            "city": "A",
        },
        {"venueid": "2", "alias": "1", "country": "US", "city": "B"},
        {"venueid": "3", "alias": "4"},
        {"venueid": "4", "alias": "3"},
    ],
    "raw_songs": [
        {"songid": "10", "times_played": "3", "last_played": str(D1)},
        {"songid": "10", "times_played": "5", "last_played": ""},
        *[{"songid": song} for song in (" 20", "20", None, None, "60")],
    ],
    "raw_users": [{"uid": str(uid)} for uid in (1, 2, 3, 10)],
    "user_listing": make_user_listing_rows([1, 2, 10, 11, 12, 13, 14, "guest"]),
    "user_attendance": marks({1: [1, 2], 2: [1, 2, 4], 3: [99], 10: [2]}),
    "sweep_log": [
        *[
            make_sweep_log_row(0, 0, 2, 3, 1),
            make_sweep_log_row(0, 0, 2, 3, 1),
            make_sweep_log_row(0, 0, 2, 3, 2),
            make_sweep_log_row(0, _, _, 0, 3),
        ],
        *[make_sweep_log_row(10, 0, 1, 2, 11), make_sweep_log_row(20, 2, 3, 2, 20.51)],
    ],
    "attendance_responses": [
        *[
            answer(1, 1, [2, 99]),
            answer(2, 1, [], status=429),
            answer(2, 1, [], status=429),
            answer(3, 2, []),
        ],
        *[
            answer(4, 12, [], status=None),
            answer(5, 13, []) | {"body": "<html>"},
            answer(6, 14, [1]),
        ],
        *[answer(10 + minute, 11, [], minute, 503) for minute in range(10)],
    ],
    "core_responses": [
        page(1, 1, "setlists", [{"uniqueid": "1", "song": "a"}, {"uniqueid": "2"}]),
        page(
            2,
            2,
            "setlists",
            [{"uniqueid": 1, "song": "a"}, {"uniqueid": "1", "song": "c", "set": "1"}],
        ),
        page(
            3,
            2,
            "setlists",
            [{"uniqueid": "3", "mood": []}, {"uniqueid": None}],
            page_no=2,
        ),
        page(4, 3, "setlists", [], status=503),
    ],
}


def normalize_rows(rows):
    normalizers = {float: lambda value: round(value, 9), datetime: datetime.timestamp}
    return [
        tuple(normalizers.get(type(value), lambda x: x)(value) for value in row)
        for row in rows
    ]


def run_named_query(spark, name, data_dir):
    return collect_sorted_rows(discover_queries()[name](spark, data_dir))


def test_frequent_song_sets_includes_itemsets_at_two_percent_support(spark, archive):
    shows = (
        [[9, 10, 11, 9]] * 5 + [[9, 10, 11], [9, 10]] + [[12, 13]] * 5 + [[14]] * 288
    )
    rows = [
        make_setlist_row(9 * show + n, show, D1, song)
        for show, songs in enumerate(shows)
        for n, song in enumerate(songs)
    ]
    expected = [
        ("10,11", 2, 6, 0.02),
        ("9,10", 2, 7, 7 / 300),
        ("9,10,11", 3, 6, 0.02),
        ("9,11", 2, 6, 0.02),
    ]
    assert (
        run_named_query(spark, "frequent_song_sets", archive(raw_setlists=rows))
        == expected
    )


def test_show_companions_requires_min_shared_shows_and_jaccard_similarity(
    spark, archive
):
    attendance = marks(
        {9: range(8), 10: range(16), 11: range(7), 12: [*range(8), *range(20, 29)]}
    )
    assert run_named_query(
        spark, "show_companions", archive(user_attendance=attendance)
    ) == [(9, 10, 8, 8, 16, 0.5)]
