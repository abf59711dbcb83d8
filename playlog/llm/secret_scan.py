"""Detect credentials and use ownership counts to distinguish real secrets from example values.

A real key belongs to one owner, even if it appears in many of their repositories. A key from documentation or a test
suite appears under many unrelated owners. Each candidate value is therefore hashed, and distinct owners and
repositories are counted per hash across the corpus. Only hashes are shuffled or stored, never plaintext values.
"""

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.llm.batches import map_texts
from playlog.llm.corpus import ROW_KEY, text_hash, text_or_empty
from playlog.llm.spans import redact, search_with_prefilter
from playlog.operators.grouping import aggregate
from playlog.operators.joins import lookup_join
from playlog.storage.scratch import materialize

# Maps each kind to its regex (group 1 captures the value) and minimum value length. These kinds are always reported.
BASE_KINDS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# These produce many false positives, so they are reported only if the value is owner-specific and looks live.
BROAD_KINDS = {
    "private_key": (r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]+)", 40),
    "vendor": (
        r"\b((?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|npm_|hf_)[\w-]+)",
        20,
    ),
    "web_token": (r"(?<![\w-])(eyJ[\w-]+\.[\w-]+\.[\w-]{20,})", 40),
    "url_password": (r"://[^\s:/@]+:([^\s:/@]+)@", 8),
    "random": (r"([A-Za-z0-9+/_-]{32,}={0,2})", 32),
}
# Every base or broad candidate contains a match for this pattern.
PREFILTER_PATTERN = r"[:=]|[A-Za-z0-9+/_-]{20}|PRIVATE KEY"
PLACEHOLDER = re.compile(
    r"example|sample|changeme|placeholder|dummy|your[_-]|xxxxx|000000|123456|abcdef",
    re.I,
)
PATTERNS = {
    kind: (re.compile(pattern, re.A), min_length)
    for kind, (pattern, min_length) in (BASE_KINDS | BROAD_KINDS).items()
}
CANDIDATE_SCHEMA = "start long, kind_no int, kind string, `end` long, value_start long, value_hash binary, looks_live boolean"


@dataclass(frozen=True)
class OwnershipConfig:
    """Owner and repository column names, and the minimum counts of both needed to classify a value as an example."""

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


def find_secrets(
    docs: DataFrame, config: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return each document's secret ``spans``, sorted by start and then kind, with owner and repository counts.

    A span's ``status`` is ``example`` if it is widely copied, else ``live`` if it looks generated, else ``weak``.
    Base kinds are always reported; broad kinds only when live. Null owners count as a single owner, and null
    repositories as a single repository per owner, so duplicate rows do not inflate the counts. Texts without
    secrets, including null and empty texts, get an empty array.
    """
    ownership_cols = F.col(config.owner).alias("owner"), F.col(config.repository).alias(
        "repository"
    )
    texts = docs.select("doc_id", text_hash(), *ownership_cols, text_or_empty())
    scanned = materialize(
        map_texts(
            texts, _scan_candidates, f"candidates array<struct<{CANDIDATE_SCHEMA}>>"
        )
    )
    candidates = scanned.select(*ROW_KEY, "owner", "repository", F.inline("candidates"))
    classified = lookup_join(
        candidates, count_owners_and_repos(candidates), ["value_hash"]
    ).withColumn("status", _classify_secret(config))
    findings = classified.filter(
        F.col("kind").isin(*BASE_KINDS) | (F.col("status") == "live")
    )
    span_expr = "struct(start, kind_no, kind, `end`, value_start, status, n_owners, n_repositories)"
    spans = aggregate(findings, ROW_KEY, spans=f"sort_array(collect_set({span_expr}))")
    return lookup_join(scanned, spans, ROW_KEY, "left").selectExpr(
        *ROW_KEY, "coalesce(spans, array()) AS spans"
    )


def redact_secrets(
    docs: DataFrame, config: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return all documents with each value found by ``find_secrets`` replaced by a placeholder such as ``[HEX]``."""
    value_spans = F.transform(
        "spans", lambda span: span.withField("start", span["value_start"])
    )
    return redact(docs, find_secrets(docs, config).withColumn("spans", value_spans))


def count_owners_and_repos(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per ``value_hash``, in stages that allow map-side partial aggregation."""
    distinct_repos = candidates.select("value_hash", "owner", "repository").distinct()
    repos_per_owner = aggregate(
        distinct_repos, ["value_hash", "owner"], n_repositories="count(*)"
    )
    return aggregate(
        repos_per_owner,
        ["value_hash"],
        n_owners="count(*)",
        n_repositories="sum(n_repositories)",
    )


def _classify_secret(config: OwnershipConfig) -> Column:
    is_example = F.expr(
        f"n_owners >= {config.example_owners} AND n_repositories >= {config.example_repositories}"
    )
    return (
        F.when(is_example, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("weak")
    )


def _scan_candidates(texts: pa.Array) -> list:
    return [
        search_with_prefilter(
            texts,
            PREFILTER_PATTERN,
            lambda matched_texts: map(candidates_in, matched_texts),
        )
    ]


def candidates_in(text: str) -> list[tuple]:
    """Return candidate secrets as ``CANDIDATE_SCHEMA`` rows, skipping broad matches fully covered by earlier kinds."""
    candidates, covered = [], bytearray(len(text))
    for kind_no, (kind, (pattern, min_length)) in enumerate(PATTERNS.items()):
        for match in pattern.finditer(text):
            value, (value_start, end) = match[1], match.span(1)
            if len(value) >= min_length and (
                kind in BASE_KINDS or 0 in covered[value_start:end]
            ):
                start = match.start() if kind in BASE_KINDS else value_start
                value_hash = hashlib.blake2b(value.encode(), digest_size=16).digest()
                candidates.append(
                    (
                        start,
                        kind_no,
                        kind,
                        end,
                        value_start,
                        value_hash,
                        looks_live(value),
                    )
                )
                covered[value_start:end] = b"\1" * len(value)
    return candidates


def looks_live(value: str) -> bool:
    """Return whether a value looks generated: high entropy, frequent digit/case transitions and no placeholder text."""
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    num_transitions = len(
        re.findall(r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])", value)
    )
    has_high_entropy = entropy >= min(3.0, 0.8 * math.log2(len(value)))
    return (
        has_high_entropy
        and num_transitions >= 0.15 * len(value)
        and not PLACEHOLDER.search(value)
    )
