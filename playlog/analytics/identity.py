"""Entity resolution for renamed venues and songs with multiple ids."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from playlog.functions.text import as_id
from playlog.operators.graph import connected_components, find_roots
from playlog.operators.grouping import aggregate
from playlog.operators.joins import lookup_join
from playlog.storage.scratch import materialize


def venue_alias_resolution(venues: DataFrame, show_venues: DataFrame) -> DataFrame:
    """Resolve each venue to its canonical venue, with the hop count and the total shows across all its aliases.

    Aliases that are 0, unparseable, unknown or self-referencing are ignored. Cycles resolve to null.
    """
    aliases = venues.selectExpr(
        "venue_id AS node", f"{as_id('alias')} AS target"
    ).filter("target NOT IN (0, node)")
    valid_aliases = aliases.join(
        venues.selectExpr("venue_id AS target"), "target", "left_semi"
    )
    alias_roots = find_roots(valid_aliases).selectExpr(
        "node AS venue_id", "root", "hops", "true AS is_alias"
    )
    resolved = venues.join(alias_roots, "venue_id", "left").selectExpr(
        "venue_id",
        "if(is_alias, root, venue_id) AS root_id",
        "int(if(is_alias, hops, 0)) AS hops",
    )
    show_counts = resolved.join(
        aggregate(show_venues, ["venue_id"], shows="count(*)"), "venue_id", "left"
    )
    canonical_venues = aggregate(
        show_counts, ["root_id"], root_shows="coalesce(sum(shows), 0)"
    ).join(
        venues.selectExpr("venue_id AS root_id", "venue_name AS root_name"), "root_id"
    )
    return lookup_join(resolved, canonical_venues, ["root_id"], "left").select(
        "venue_id", "root_id", "root_name", "hops", "root_shows"
    )


def song_identity_clusters(raw_songs: DataFrame, raw_setlists: DataFrame) -> DataFrame:
    """Cluster song ids linked directly or transitively by shared titles, using the smallest id as the cluster id.

    Titles are trimmed and ASCII-lowercased before matching. Empty titles never match.
    """
    song_records = raw_songs.selectExpr("songid", "song", "0 AS performed").union(
        raw_setlists.selectExpr("songid", "song", "1")
    )
    normalized = aggregate(
        song_records, ["songid", "song"], performances="sum(performed)"
    ).selectExpr(
        f"{as_id('songid')} AS node",
        f"translate(trim(song), '{ascii_uppercase}', '{ascii_lowercase}') AS title",
        "performances",
    )
    valid_songs = materialize(normalized.filter("node IS NOT NULL"))
    titles = valid_songs.filter("title <> ''")
    # Linking each id to its title's smallest id gives the same connected components as linking all pairs.
    edges = lookup_join(
        titles, aggregate(titles, ["title"], b="min(node)"), ["title"]
    ).selectExpr("node AS a", "b")
    songs = (
        aggregate(valid_songs, ["node"], performances="sum(performances)")
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "node AS song_id", "coalesce(component, node) AS cluster_id", "performances"
        )
    )
    clusters = aggregate(
        songs, ["cluster_id"], cluster_size="count(*)", cluster_rows="sum(performances)"
    )
    return lookup_join(songs.drop("performances"), clusters, ["cluster_id"])
