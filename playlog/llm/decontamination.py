"""Finds benchmark text in training documents through a positional inverted index, with built-in functions only.

The index holds a posting (term, document, position) for each word. A benchmark window is looked up from its rarest
term: each posting of that term, less the term's offset in the window, is a place where the window could start. These
places are intersected with the offset-adjusted postings of the next rarest term, and the few that remain with those
of all other terms. Every intersection is keyed by document, so a frequent term never gathers in one task.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.llm.corpus import (
    ROW_KEY,
    materialize_with_count,
    text_hash,
    text_or_empty,
    anti_join_null_safe,
)
from playlog.operators.grouping import aggregate
from playlog.operators.joins import lookup_join
from playlog.storage.scratch import materialize

# ASCII characters other than letters and digits part words. Java looks listed characters up in a table, which is
# several times faster than testing ranges.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD = f"[^{SEPARATORS}]+"
# The term that closes every document. Its position is the document's number of words.
END = ""
POSITION_BIN_BITS = 6
MATCH_KEY = [*ROW_KEY, "window_key", "length", "start"]


def _extract_terms(pattern: str) -> Column:
    lowered = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowered, F.lit(pattern), 0)


def build_inverted_index(docs: DataFrame) -> DataFrame:
    """The index: (doc_id, text_hash, position, term) for each word from position 0, and for ``END``.

    Store it to search the same corpus for several benchmarks.
    """
    keyed = docs.select("doc_id", text_hash(), text_or_empty())
    return keyed.select(
        *ROW_KEY, F.posexplode(_extract_terms(rf"{WORD}|\z")).alias("position", "term")
    )


def build_benchmark_windows(benchmark: DataFrame, size: int = 10) -> DataFrame:
    """(window_key, terms, item_id) for each run of ``size`` words of an item, or all of a shorter item's words."""
    return (
        benchmark.select("item_id", _extract_terms(WORD).alias("words"))
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(1, size(words) - {size} + 1))) AS first_word",
        )
        .selectExpr("item_id", f"slice(words, first_word, {size}) AS terms")
        .selectExpr(
            "unhex(md5(concat_ws(' ', terms))) AS window_key", "terms", "item_id"
        )
        .distinct()
    )


def find_matches(index: DataFrame, windows: DataFrame, slop: int = 2) -> DataFrame:
    """(doc_id, text_hash, window_key, length, start, exact) for each occurrence of a window in a stored index.

    In a proximity match, every term lies within ``slop`` words of where the rarest term says it should.
    In an ``exact`` one, every term lies right there.
    """
    probes = materialize_with_count(_rank_terms_by_rarity(index, windows)).join_side
    rarest = probes.filter("rarity = 1").select(
        "term", "window_key", "length", "offset", "next_term", "next_offset"
    )
    starts = index.join(rarest, "term").selectExpr(
        *MATCH_KEY[:-1],
        "position - offset AS start",
        "next_term AS term",
        "next_offset AS offset",
    )
    second_postings = index.join(
        rarest.selectExpr("next_term AS term"), "term", "left_semi"
    )
    places = materialize(
        _join_postings(starts, second_postings, slop, "left_semi")
        .select(MATCH_KEY)
        .distinct()
    )

    # A quoted passage has a place at each of its words, so there are far fewer documents than places.
    nearby = lookup_join(
        index,
        materialize_with_count(places.select(ROW_KEY).distinct()).join_side,
        ROW_KEY,
        "left_semi",
    )
    expected = places.join(probes.select("window_key", "term", "offset"), "window_key")
    found = aggregate(
        _join_postings(expected, nearby, slop, "inner"),
        [*MATCH_KEY, "offset"],
        shift="min(abs(position - start - offset))",
    )
    matches = aggregate(found, MATCH_KEY, n_found="count(*)", exact="max(shift) = 0")
    return matches.filter("n_found = length").drop("n_found")


def _rank_terms_by_rarity(index: DataFrame, windows: DataFrame) -> DataFrame:
    """Each window's terms with their ``rarity`` from 1 and the next rarest term; the last is its own next."""
    terms = (
        windows.dropDuplicates(["window_key"])
        .selectExpr(
            "window_key", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
        .join(aggregate(index, ["term"], frequency="count(*)"), "term", "left")
    )
    order = "OVER (PARTITION BY window_key ORDER BY frequency NULLS FIRST, offset)"
    return terms.selectExpr(
        "*",
        f"row_number() {order} AS rarity",
        f"coalesce(lead(term) {order}, term) AS next_term",
        f"coalesce(lead(offset) {order}, offset) AS next_offset",
    )


def _join_postings(
    expected: DataFrame, postings: DataFrame, slop: int, how: str
) -> DataFrame:
    """Join terms expected at ``start + offset`` to their postings within ``slop`` of there.

    Positions are matched by cell first, which keeps the work linear in a document that repeats a term endlessly.
    """
    cells = (
        f"shiftright(start + offset + {shift}, {POSITION_BIN_BITS})"
        for shift in (-slop, slop)
    )
    wanted = expected.selectExpr("*", f"explode(sequence({', '.join(cells)})) AS cell")
    held = postings.selectExpr(
        "doc_id AS held_id", "text_hash AS held_hash", "term AS held_term", "position"
    )
    condition = f"""
        doc_id <=> held_id AND text_hash = held_hash AND term = held_term
        AND cell = shiftright(position, {POSITION_BIN_BITS}) AND abs(position - start - offset) <= {slop}"""
    return wanted.join(held, F.expr(condition), how)


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 2
) -> DataFrame:
    """For each document: n_words, n_hit, item_ids and near_item_ids, the last two as sorted strings.

    ``n_hit`` counts the words inside exact matches and ``item_ids`` lists their items. ``near_item_ids`` lists the
    items with any match, exact or by proximity. Null and wordless texts match nothing, on either side. Items that
    share an id count once; an item with a null id hits words but is not listed.
    """
    windows = materialize_with_count(build_benchmark_windows(benchmark, window_words))
    end = docs.sparkSession.range(1).select(F.lit(END))
    vocabulary = materialize_with_count(
        windows.rows.selectExpr("explode(terms) AS term").union(end).distinct()
    )
    # Postings of terms that no window has would never be read.
    index = materialize(
        build_inverted_index(docs).join(vocabulary.join_side, "term", "left_semi")
    )
    matches = materialize(find_matches(index, windows.rows, slop))

    in_order = f"OVER (PARTITION BY {', '.join(ROW_KEY)} ORDER BY start, length"
    reached = f"max(start + length) {in_order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    covered = matches.filter("exact").selectExpr(
        *ROW_KEY, f"start + length - greatest(start, {reached}) AS new_words"
    )
    hits = aggregate(covered, ROW_KEY, n_hit="sum(greatest(new_words, 0))")
    items = aggregate(
        matches.join(windows.join_side.select("window_key", "item_id"), "window_key"),
        ROW_KEY,
        item_ids="sort_array(collect_set(string(item_id)) FILTER (WHERE exact))",
        near_item_ids="sort_array(collect_set(string(item_id)))",
    )
    documents = index.filter(F.col("term") == END)
    return lookup_join(
        documents, lookup_join(items, hits, ROW_KEY, "left"), ROW_KEY, "left"
    ).selectExpr(
        *ROW_KEY,
        "bigint(position) AS n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(near_item_ids, array()) AS near_item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """The documents in which no window of the benchmark occurs exactly."""
    report = build_contamination_report(docs, benchmark, window_words, slop=0)
    return anti_join_null_safe(docs, report.filter("n_hit > 0"), "doc_id", text_hash())
