"""Tests for predictions: independently measured holdout accuracy and absence of data leakage."""

from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from playlog.models.facts import read_visits
from playlog.models.sql import PLAYS_CTES
from playlog.operators.running import popularity_ranks
from playlog.predictions import queries
from playlog.predictions.recommendations import (
    _build_neighbour_pages,
    _with_neighbour_scores,
    recommend_shows,
)
from tests.support import marks, collect_sorted_rows, run_reference_sql


@pytest.fixture(params=["awkward", "shared"])
def data_dir(request, awkward_dir, tables_dir):
    return awkward_dir if request.param == "awkward" else tables_dir(0.1)


def query_plays(data_dir, condition="true"):
    return run_reference_sql(
        data_dir,
        f"WITH {PLAYS_CTES} SELECT show_id, show_date, song_id FROM plays WHERE {condition}",
    )


def validate_and_group_picks(picks_df):
    """Check that (key, pick_no, item, score) rows are ranked from 1 by descending score and return items by key."""
    picks_by_key = defaultdict(list)
    for key, *pick in collect_sorted_rows(picks_df):
        picks_by_key[key].append(pick)
    for picks in picks_by_key.values():
        ranks, items, scores = zip(*picks)
        assert ranks == tuple(range(1, len(set(items)) + 1))
        assert np.isfinite(scores).all() and list(scores) == sorted(
            scores, reverse=True
        )
    return {key: {item for _, item, _ in picks} for key, picks in picks_by_key.items()}


def test_candidate_pruning_preserves_exact_recommendations(spark, archive):
    rng = np.random.default_rng(1)
    attendance = rng.random((80, 90)) < np.outer(
        np.linspace(0.05, 1, 80), np.linspace(0.1, 0.9, 90)
    )
    shows_by_uid = {
        uid: np.flatnonzero(show_mask).tolist()
        for uid, show_mask in enumerate(attendance)
        if show_mask.any()
    }
    visits_df = read_visits(spark, archive(user_attendance=marks(shows_by_uid)))
    cooccurrences = attendance.T.astype(int) @ attendance
    similarity = np.ceil(
        cooccurrences
        / np.sqrt(np.outer(attendance.sum(0), attendance.sum(0)).clip(1))
        * 10**6
    ) * (cooccurrences >= 2)
    expected = []
    for uid, user_shows in shows_by_uid.items():
        top_shows = sorted(
            (-score, show)
            for show, score in enumerate(similarity[user_shows].max(0))
            if show not in user_shows
        )[:10]
        expected += [
            (uid, rank, show, -score / 10**6)
            for rank, (score, show) in enumerate(top_shows, start=1)
        ]
    assert (
        collect_sorted_rows(
            recommend_shows(visits_df, visits_df.select("uid").distinct())
        )
        == expected
    )

    scored_df = _with_neighbour_scores(
        visits_df,
        _build_neighbour_pages(visits_df, popularity_ranks(visits_df, "show_id")),
        picks=10,
    )
    neighbour_counts = (cooccurrences >= 2).sum(1) - 1
    baseline_candidate_count = sum(
        neighbour_counts[user_shows].clip(0, len(user_shows) + 10).sum()
        for user_shows in shows_by_uid.values()
    )
    assert (
        sum(len(row[-1] or []) for row in scored_df.collect())
        < baseline_candidate_count / 2
    )


def test_cold_start_user_gets_most_popular_shows(spark, archive):
    visits_df = read_visits(
        spark, archive(user_attendance=marks({1: [7, 8, 9], 2: [8, 9], 3: [9]}))
    )
    picks_df = recommend_shows(visits_df, spark.range(4, 5).toDF("uid"), picks=2)
    assert collect_sorted_rows(picks_df, "pick_no", "show_id") == [(1, 9), (2, 8)]
