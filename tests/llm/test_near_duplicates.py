"""Tests for near-duplicate clustering, checked against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from playlog.llm import weighted_minhash as minhash
from playlog.llm.near_duplicates import (
    SimilarityConfig,
    _generate_prefix_candidates,
    find_near_duplicates,
    fit_idf,
)
from playlog.llm.queries import near_duplicate_classes
from playlog.session import create_literal_df
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

UNIFORM_IDF = np.ones(minhash.NUM_FREQUENCY_BUCKETS)


def find_similar_pairs_brute_force(texts, idf):
    weights = [
        dict(zip(*[array.tolist() for array in weighted_shingles], strict=True))
        for weighted_shingles in minhash.compute_tfidf_weights(pa.array(texts), 5, idf)
    ]
    totals = [sum(doc_weights.values()) for doc_weights in weights]
    for a, b in combinations(range(len(weights)), 2):
        if min(totals[a], totals[b]) >= 0.79 * max(totals[a], totals[b]):
            intersection = sum(
                min(weights[a][shingle], weights[b][shingle])
                for shingle in weights[a].keys() & weights[b].keys()
            )
            if intersection / (totals[a] + totals[b] - intersection) >= 0.8 - 1e-9:
                yield a, b


def cluster_brute_force(texts, idf):
    class_ids = list(range(len(texts)))
    for a, b in find_similar_pairs_brute_force(texts, idf):
        min_id, max_id = sorted((class_ids[a], class_ids[b]))
        class_ids = [
            min_id if class_id == max_id else class_id for class_id in class_ids
        ]
    return list(enumerate(class_ids))


def generate_near_duplicates():
    """Generate texts by making a few edits to earlier ones, so many pairs are near the similarity threshold."""
    rng = random.Random(1)
    texts = [generate_text("origin", 150)]
    for _ in range(70):
        texts.append(
            replace_words(rng.choice(texts), *rng.sample(range(150), rng.randint(1, 4)))
        )
    return texts


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    shingles = np.sort(rng.integers(2**64, size=900, dtype=np.uint64))
    sampler = minhash.WeightedMinHashSampler(3_000)
    base = minhash.WeightedShingles(shingles, rng.uniform(1, 6, 900))
    variants = (
        (shingles, base.weights * 0.8),
        (shingles[:500], base.weights[:500]),
        (shingles, rng.uniform(1, 6, 900)),
    )
    for variant in map(minhash.WeightedShingles._make, variants):
        collision_rate = np.mean(sampler.sample(base) == sampler.sample(variant))
        assert collision_rate == pytest.approx(
            minhash.weighted_jaccard(base, variant), abs=0.03
        )


def test_shared_corpus_clusters_match_brute_force(spark, tables_dir):
    texts = [row[1] for row in read_table_rows(tables_dir(0.01))]
    expected = cluster_brute_force(
        texts, fit_idf(documents(spark, texts), SimilarityConfig())
    )
    assert (
        collect_sorted_rows(
            near_duplicate_classes(spark, tables_dir(0.01)), "doc_id", "class_id"
        )
        == expected
    )
    assert len({class_id for _, class_id in expected}) < len(set(texts))


def test_finds_similar_pairs_missed_by_bucket_pivots(spark, no_broadcasts):
    docs = documents(spark, texts := generate_near_duplicates())
    expected = cluster_brute_force(texts, fit_idf(docs, SimilarityConfig()))
    assert (
        collect_sorted_rows(find_near_duplicates(docs), "doc_id", "class_id")
        == expected
    )
    assert 5 < len({class_id for _, class_id in expected}) < 65


def test_prefix_filter_keeps_all_similar_pairs_and_skips_template_only_overlap(spark):
    texts = [
        *generate_near_duplicates(),
        *(
            f"{generate_text('template', 100)} {generate_text(n, 20)}"
            for n in range(40)
        ),
    ]
    df = create_literal_df(
        spark,
        [(n, n, text) for n, text in enumerate(texts)],
        "text_key INT, class INT, text STRING",
    )
    pairs = _generate_prefix_candidates(
        df.coalesce(2), spark.sparkContext.broadcast(UNIFORM_IDF), SimilarityConfig()
    )
    candidates = {tuple(sorted(pair)) for pair in collect_sorted_rows(pairs)}
    assert (
        candidates >= set(find_similar_pairs_brute_force(texts, UNIFORM_IDF))
        and max(b for _, b in candidates) <= 70
    )


def test_idf_downweights_boilerplate(spark):
    texts = [
        f"{generate_text('notice', 100)} {generate_text(n, 10)}" for n in range(60)
    ]
    assert any(find_similar_pairs_brute_force(texts, UNIFORM_IDF))
    assert not any(
        find_similar_pairs_brute_force(
            texts, fit_idf(documents(spark, texts), SimilarityConfig())
        )
    )


def test_handles_edge_case_rows(spark):
    same_prefix_text = " ".join(
        LONG_TEXT.split()[:60_000] + generate_text("other end", 60_000).split()
    )
    extra_rows = [
        (8, replace_words(LONG_TEXT, 7, 119_999).upper()),
        (9, same_prefix_text),
        (10, "two words"),
        (11, "Two\nwords"),
    ]
    clusters_df = find_near_duplicates(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS + extra_rows))
    )
    assert collect_sorted_rows(
        clusters_df, "class_id", "doc_id", "class_size", "kept"
    ) == [
        (None, None, 1, True),
        (-(2**63), -(2**63), 1, True),
        *[(1, doc_id, 4, doc_id == 1) for doc_id in (None, 1, 2, 3)],
        *[(4, 4, 2, True), (4, 8, 2, False)],
        *[(5, 5, size, True) for size in (1, 2, 2)],
        *[(9, 9, 1, True), (10, 10, 2, True), (10, 11, 2, False)],
    ]


def test_handles_empty_input(no_docs):
    assert find_near_duplicates(no_docs).collect() == []
