"""Helpers for building small test corpora. All texts, credentials and personal data in these tests are synthetic."""

import random
import string

import pyarrow.parquet as pq

from playlog.session import create_literal_df

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = "row text_hash text_key host kept size draw node shard spans label term start class a.b".split()


def generate_text(seed, num_words=60, alphabet=string.ascii_lowercase[6:]):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_words(text, *positions):
    words = text.split()
    return " ".join(
        f"edit{positions}x{i}".replace(" ", "") if i in positions else word
        for i, word in enumerate(words)
    )


LONG_TEXT = generate_text("long", 120_000)
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n", "en", None),
    (4, LONG_TEXT, "en", "a"),
    (5, generate_text(5), "en", "b"),
    (5, generate_text(5), "en", "b"),
    (5, generate_text(6), None, "b"),
    (None, generate_text(7), "en", None),
    (None, None, None, None),
    (-(2**63), "É 😀 İ\0 ǅ ſ", "fr", "http://["),
]


def documents(spark, rows):
    """Build a documents DataFrame. Omitted trailing columns are null, and a plain string uses its index as doc_id."""
    rows_with_ids = [
        (index, row) if isinstance(row, str) else row for index, row in enumerate(rows)
    ]
    return create_literal_df(
        spark, [(*row, None, None)[:4] for row in rows_with_ids], SCHEMA
    ).coalesce(2)


def with_clashing_columns(docs):
    return docs.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def read_table_rows(data_dir, table="documents"):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
