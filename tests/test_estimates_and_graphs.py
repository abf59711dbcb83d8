"""Compare analyses that have no exact SQL equivalent with brute-force results on edge-case and shared datasets."""

import math
from collections import defaultdict

import numpy as np
import pytest

from playlog.analytics import queries
from playlog.analytics.sql import ALL_SIMILAR_SETLISTS_SQL, SONG_TRANSITIONS_SQL
from playlog.functions.sql import seconds
from playlog.models.sql import PLAYS_CTES, SHOWS_CTE, VISITS_CTE
from tests.support import collect_sorted_rows, run_reference_sql


@pytest.fixture(params=["awkward", "shared"])
def data_dir(request, awkward_dir, tables_dir):
    return awkward_dir if request.param == "awkward" else tables_dir(0.1)


def assert_close_counts(actual, expected):
    """Compare (key, exact count, estimated count) rows, allowing a tolerance only on the estimate."""
    assert [row[:2] for row in actual] == [row[:2] for row in sorted(expected)]
    for (*_, estimate), (*_, exact_count) in zip(actual, sorted(expected)):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_song_audiences(spark, data_dir):
    exact_sql = f"""WITH {PLAYS_CTES}, {VISITS_CTE} SELECT song_id, count(DISTINCT show_id), count(DISTINCT uid)
        FROM visits JOIN plays USING (show_id) GROUP BY song_id"""
    assert_close_counts(
        collect_sorted_rows(queries.approx_song_audience(spark, data_dir)),
        run_reference_sql(data_dir, exact_sql),
    )


def test_track_time_quantiles(spark, data_dir):
    durations_sql = f"SELECT song_id, {seconds('tracktime')} AS time FROM plays WHERE time IS NOT NULL"
    durations_by_song = dict(
        run_reference_sql(
            data_dir,
            f"WITH {PLAYS_CTES} SELECT song_id, list(time) FROM ({durations_sql}) GROUP BY song_id",
        )
    )
    result = collect_sorted_rows(queries.approx_track_time_quantiles(spark, data_dir))
    assert [row[:4] for row in result] == [
        (song, len(durations), min(durations), max(durations))
        for song, durations in sorted(durations_by_song.items())
    ]
    for song, count, _, _, *quantiles in result:
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(
            durations_by_song[song]
        )
        for probability, value in zip([0.5, 0.9, 0.99], quantiles):
            assert (
                sum(duration < value for duration in durations_by_song[song])
                <= (probability + 0.01) * count
            )
            assert (
                sum(duration <= value for duration in durations_by_song[song])
                >= (probability - 0.01) * count
            )


def test_similar_setlists(spark, data_dir):
    expected = set(run_reference_sql(data_dir, ALL_SIMILAR_SETLISTS_SQL))
    actual = collect_sorted_rows(queries.similar_setlists(spark, data_dir))
    assert actual and len(actual) == len(set(actual)) >= len(expected) - math.ceil(
        0.01 * len(expected)
    )
    assert {pair for pair in expected if pair[-1] == 1} <= set(actual) <= expected


def test_transition_rank(spark, data_dir):
    songs = [
        song
        for (song,) in run_reference_sql(
            data_dir, f"WITH {PLAYS_CTES} SELECT DISTINCT song_id FROM plays ORDER BY 1"
        )
    ]
    song_index = {song: i for i, song in enumerate(songs)}
    weights = np.zeros((len(songs), len(songs)))
    for source, target, transitions, *_ in run_reference_sql(
        data_dir, SONG_TRANSITIONS_SQL
    ):
        weights[song_index[source], song_index[target]] = transitions
    in_degrees = (weights > 0).sum(axis=0)
    weights[weights.sum(axis=1) == 0] = 1
    coefficients = (
        np.eye(len(songs)) - 0.85 * (weights / weights.sum(axis=1, keepdims=True)).T
    )
    expected = np.linalg.solve(coefficients, np.full(len(songs), 0.15 / len(songs)))

    result = collect_sorted_rows(queries.song_transition_rank(spark, data_dir))
    assert [(song, count) for song, _, count in result] == list(zip(songs, in_degrees))
    assert [score for _, score, _ in result] == pytest.approx(expected, rel=1e-4)
    assert sum(score for _, score, _ in result) == pytest.approx(1, abs=1e-12)


def test_fan_separation(spark, data_dir):
    visit_rows = run_reference_sql(
        data_dir,
        f"WITH {VISITS_CTE} SELECT uid, list(show_id) FROM visits GROUP BY uid",
    )
    shows_by_uid = {uid: set(show_ids) for uid, show_ids in visit_rows}
    frontier = [min(shows_by_uid, key=lambda uid: (-len(shows_by_uid[uid]), uid))]
    reached, hops = {frontier[0]: (0, None)}, 0
    while frontier:
        frontier_shows, hops = (
            set().union(*(shows_by_uid[uid] for uid in frontier)),
            hops + 1,
        )
        frontier = [
            uid
            for uid in shows_by_uid
            if uid not in reached and shows_by_uid[uid] & frontier_shows
        ]
        reached |= {
            uid: (hops, min(shows_by_uid[uid] & frontier_shows)) for uid in frontier
        }
    expected = [(uid, *reached.get(uid, (None, None))) for uid in sorted(shows_by_uid)]
    assert collect_sorted_rows(queries.fan_separation(spark, data_dir)) == expected


def test_setlist_clusters(spark, data_dir):
    pairs = np.array(
        run_reference_sql(
            data_dir, f"WITH {PLAYS_CTES} SELECT DISTINCT show_id, song_id FROM plays"
        )
    )
    (shows, row_indices), (songs, column_indices) = (
        np.unique(ids, return_inverse=True) for ids in pairs.T
    )
    vectors = np.zeros((len(shows), len(songs)))
    vectors[row_indices, column_indices] = 1

    show_ids, sizes, clusters, distances = map(
        np.array, zip(*collect_sorted_rows(queries.setlist_clusters(spark, data_dir)))
    )
    assert (
        (show_ids == shows).all()
        and (sizes == vectors.sum(axis=1)).all()
        and set(clusters) <= set(range(8))
    )
    for cluster in set(clusters):
        members = vectors[clusters == cluster]
        assert distances[clusters == cluster] == pytest.approx(
            ((members - members.mean(axis=0)) ** 2).sum(axis=1)
        )
    assert distances.sum() <= 0.95 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    clusters_by_vector = defaultdict(set)
    for vector, cluster in zip(vectors, clusters):
        clusters_by_vector[vector.tobytes()].add(cluster)
    assert all(len(cluster_ids) == 1 for cluster_ids in clusters_by_vector.values())
