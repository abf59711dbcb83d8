"""Market basket analysis and clustering of shows as song sets, ignoring order and duplicates."""

import math
from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame

from playlog.operators.baskets import frequent_itemsets, count_cooccurrences
from playlog.operators.grouping import aggregate
from playlog.operators.joins import lookup_join
from playlog.operators.similarity import (
    SimilarityThreshold,
    by_minhash,
    find_similar_baskets,
)
from playlog.storage.scratch import materialize, materialize_measured

SETLIST_SIMILARITY_THRESHOLDS = SimilarityThreshold(jaccard=Fraction(3, 5), min_size=8)
# K-means converges when no centroid moves by more than this cosine distance in an iteration.
CLUSTER_TOLERANCE = 1e-4
CLUSTER_SEED = 7
UNLIMITED = 2**31 - 1


def _build_song_baskets(plays: DataFrame) -> DataFrame:
    return materialize(
        plays.selectExpr("show_id AS basket", "song_id AS item").dropna().distinct()
    )


def _count_shows(show_songs: DataFrame) -> int:
    return show_songs.select("basket").distinct().count()


def song_pairs(plays: DataFrame) -> DataFrame:
    """Find song pairs that co-occur in at least two shows, with confidence and lift."""
    show_songs = _build_song_baskets(plays)
    show_counts = aggregate(show_songs, ["item"], shows="count(*)")
    pairs = lookup_join(
        count_cooccurrences(show_songs),
        show_counts.toDF("item_a", "shows_a"),
        ["item_a"],
    )
    return lookup_join(
        pairs, show_counts.toDF("item_b", "shows_b"), ["item_b"]
    ).selectExpr(
        "item_a AS song_a",
        "item_b AS song_b",
        "shared AS shows_together",
        "shows_a",
        "shows_b",
        "shared / shows_a AS confidence_ab",
        f"double(shared) * {_count_shows(show_songs)} / (double(shows_a) * shows_b) AS lift",
    )


def frequent_song_sets(
    plays: DataFrame, min_shows: int = 5, min_support: Fraction = Fraction(2, 100)
) -> DataFrame:
    """Find all itemsets of two or more songs that occur in at least ``min_shows`` shows and meet ``min_support``."""
    show_songs = _build_song_baskets(plays)
    num_shows = _count_shows(show_songs)
    return frequent_itemsets(
        show_songs, max(min_shows, math.ceil(min_support * num_shows))
    ).selectExpr(
        "array_join(cast(itemset AS ARRAY<STRING>), ',') AS song_ids",
        "size(itemset) AS set_size",
        "baskets AS shows",
        f"baskets / {num_shows} AS support",
    )


def similar_setlists(
    setlists: DataFrame, thresholds: SimilarityThreshold = SETLIST_SIMILARITY_THRESHOLDS
) -> DataFrame:
    """Find pairs of shows, across all artists, whose song sets meet the similarity ``thresholds``.

    Reported metrics are exact and identical setlists are always found. See ``by_minhash`` for recall on other pairs.
    """
    return find_similar_baskets(
        _build_song_baskets(setlists), thresholds, by_minhash
    ).selectExpr(
        "basket_a AS show_a",
        "basket_b AS show_b",
        "int(shared) AS shared_songs",
        "jaccard",
    )


def setlist_clusters(plays: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Cluster shows by repertoire with k-means and compute each show's squared distance from its cluster mean.

    Each song is one feature. Clustering uses cosine distance because setlists are so far apart in Euclidean space
    that an initial centroid would be assigned only its own show. The reported squared Euclidean distance is then
    computed exactly, using integer arithmetic until the final division.
    """
    show_songs = _build_song_baskets(plays)
    setlists, metrics = materialize_measured(
        aggregate(
            show_songs, ["basket"], songs="sort_array(collect_list(string(item)))"
        ),
        differ="min(xxhash64(songs)) < max(xxhash64(songs))",
    )
    if metrics["differ"]:
        vectorizer = CountVectorizer(
            inputCol="songs", outputCol="features", vocabSize=UNLIMITED, binary=True
        )
        vectors = vectorizer.fit(setlists).transform(setlists)
        kmeans = KMeans(
            k=num_clusters, maxIter=UNLIMITED, tol=CLUSTER_TOLERANCE, seed=CLUSTER_SEED
        )
        model = (
            kmeans.setDistanceMeasure("cosine")
            .setPredictionCol("cluster_no")
            .fit(vectors)
        )
        assignments = materialize(
            model.transform(vectors).select("basket", "cluster_no")
        )
    else:
        assignments = setlists.selectExpr("basket", "0 AS cluster_no")

    cluster_songs = materialize(lookup_join(show_songs, assignments, ["basket"]))
    song_counts = aggregate(
        cluster_songs, ["cluster_no", "item"], holders="cast(count(*) AS DECIMAL(15))"
    )
    norms = aggregate(song_counts, ["cluster_no"], norm="sum(holders * holders)").join(
        aggregate(assignments, ["cluster_no"], n="cast(count(*) AS DECIMAL(15))"),
        "cluster_no",
    )
    dot_products = aggregate(
        lookup_join(cluster_songs, song_counts, ["cluster_no", "item"]),
        ["basket", "cluster_no"],
        songs="int(count(*))",
        agreement="sum(holders)",
    )
    return lookup_join(dot_products, norms, ["cluster_no"]).selectExpr(
        "basket AS show_id",
        "songs AS distinct_songs",
        "cluster_no",
        "double(n * n * songs - 2 * n * agreement + norm) / double(n * n) AS distance",
    )
