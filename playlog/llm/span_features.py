"""Tokenization, candidate span generation and span-level features for PII detection.

A candidate is any sequence of at most ``MAX_SPAN_TOKENS`` tokens that contains an anchor (a digit, an @ or an
obfuscated @ such as "[at]") or closely follows a name cue such as a title. No other token can be part of an entity,
so only the regions around anchors and cues are tokenized.
"""

import re
import zlib
from collections.abc import Iterator

import numpy as np

from playlog.llm.span_crf import NUM_FEATURE_BUCKETS, MAX_SPAN_TOKENS
from playlog.llm.words import ODD_MULTIPLIER, bounds_of, mix64

# Keywords that precede a name or appear in an address or a date.
NAME_CUES = "Mr Mrs Ms Dr Prof Herr Frau Mme Sr Sra Dear Name name".split()
STREET_SUFFIXES = "street st avenue ave road rd lane drive boulevard blvd".split()
MONTHS = "january february march april may june july august september october november december".split()

ANCHOR = r"[0-9@]|[\[(](?:at|AT)[\])]"
PREFILTER_PATTERN = rf"{ANCHOR}|\b(?:{'|'.join(NAME_CUES)})\b"
TOKEN = re.compile(r"[\[(](?:at|dot|AT|DOT)[\])]|\w+|\S")
CONTEXT_TOKENS = 3
CONTEXT_RADIUS = MAX_SPAN_TOKENS + 2 * CONTEXT_TOKENS
SPAN_START_BATCH_SIZE = 8192

_ANCHOR = re.compile(ANCHOR)
_HINT = re.compile(PREFILTER_PATTERN, re.A)
_FOLLOWING_WORDS = re.compile(rf"\S*(?:\s+\S+){{0,{CONTEXT_RADIUS}}}")
_INVERSE_MULTIPLIER = np.uint64(pow(int(ODD_MULTIPLIER), -1, 2**64))


def luhn_sum(digits: str) -> int:
    """Return the Luhn sum, which is a multiple of ten for a valid card number."""
    return sum(map(int, digits[::-2])) + sum(
        sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]
    )


def _find_candidate_regions(text: str) -> Iterator[tuple[int, int]]:
    """Yield disjoint (start, end) regions covering at least ``CONTEXT_RADIUS`` words around every anchor and cue."""
    start = end = search_pos = 0
    while match := _HINT.search(text, search_pos):
        preceding = text[end : match.start()].rsplit(None, CONTEXT_RADIUS + 1)
        if len(preceding) > CONTEXT_RADIUS + 1:
            yield start, end
            start = end + len(preceding[0])
        following = _FOLLOWING_WORDS.match(text, match.start())
        end = following.end()
        search_pos = match.start() + len(following[0].split(None, 1)[0])
    yield start, end


def _token_shapes(token: str) -> tuple[str, str]:
    """Return the fine-grained and coarse word shapes of a token."""
    lowered = token.lower()
    if token.isdigit():
        return (
            f"{min(len(token), 20)} digits"
            + " over 255" * (len(token) == 3 and token > "255"),
            "number",
        )
    if token in NAME_CUES:
        return token, "cue"
    if token.istitle() and (lowered in STREET_SUFFIXES or lowered in MONTHS):
        return ("street",) * 2 if lowered in STREET_SUFFIXES else ("month",) * 2
    if token.isalpha():
        return (
            "Word" if token.istitle() else "WORD" if token.isupper() else "word"
        ), "word"
    if token[0].isalnum() or token[0] == "_":
        return "AA99" if re.match("[A-Z]{2}[0-9]{2}", token) else "mixed", "word"
    return (lowered[1:-1] or lowered,) * 2


def _extract_token_features(token: str) -> tuple[int, ...]:
    digits = re.sub("[^0-9]", "", token)
    hashes = [
        zlib.crc32(part.encode())
        for part in (token.lower(), *(_token_shapes(token) if token else ("", "")))
    ]
    checksums = luhn_sum(digits), luhn_sum(digits + "0")
    return (
        *hashes,
        len(digits),
        *checksums,
        bool(_ANCHOR.search(token)),
        token in NAME_CUES,
        token == "@",
        not token,
    )


class TokenBatch:
    """Concatenated tokens for a batch of texts. Regions are separated by empty padding tokens that no span may contain."""

    def __init__(self, texts: list[str]):
        padding = [(-1, -2, -1, "")] * CONTEXT_TOKENS
        rows = list(padding)
        for text_index, text in enumerate(texts):
            for start, end in _find_candidate_regions(text):
                rows += [
                    (text_index, *match.span(), match[0])
                    for match in TOKEN.finditer(text, start, end)
                ]
                rows += padding if end else []
        *positions, words = zip(*rows, strict=True)
        self.owners, self.starts, self.ends = map(np.array, positions)
        vocab = {word: word_id for word_id, word in enumerate(dict.fromkeys(words))}
        features = np.array(list(map(_extract_token_features, vocab)), np.int64)[
            [vocab[word] for word in words]
        ]
        (
            self._word,
            self._fine,
            self._coarse,
            digit_counts,
            even,
            odd,
            anchors,
            cues,
            at_signs,
            is_padding,
        ) = features.T
        self._spaced = (self.starts != np.roll(self.ends, 1)).astype(np.int64)
        (
            self._digits,
            self._anchors,
            self._cues,
            self._at_signs,
            self._gaps,
            self._spaces,
        ) = map(
            bounds_of, (digit_counts, anchors, cues, at_signs, is_padding, self._spaced)
        )
        # A token's contribution to the Luhn sum depends on the parity of the number of digits after it in the span.
        self._checks = np.stack(
            [
                bounds_of(np.where(self._digits[1:] % 2 == parity, even, odd))
                for parity in (0, 1)
            ]
        )
        self._unwind = np.cumprod(np.full(len(rows), _INVERSE_MULTIPLIER))
        powers = np.cumprod(np.full(len(rows), ODD_MULTIPLIER))
        self._rolled = [
            np.cumsum(_combine_hashes(shape, self._spaced) * powers)
            for shape in (self._fine, self._coarse)
        ]

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all candidate spans in order, as batches of start and exclusive end token indices."""
        num_tokens = len(self.owners)
        for offset in range(CONTEXT_TOKENS, num_tokens, SPAN_START_BATCH_SIZE):
            starts, deltas = np.mgrid[
                offset : min(offset + SPAN_START_BATCH_SIZE, num_tokens),
                :MAX_SPAN_TOKENS,
            ].reshape(2, -1)
            ends = np.minimum(starts + deltas + 1, num_tokens)
            has_anchor = self._anchors[ends] > self._anchors[starts]
            follows_cue = self._cues[starts] > self._cues[starts - 2]
            is_candidate = (has_anchor | follows_cue) & (
                self._gaps[ends] == self._gaps[starts]
            )
            yield starts[is_candidate], ends[is_candidate]

    def features(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return one row of hashed feature indices per span, covering its shape, digits, boundaries and context words."""
        word = self._word
        fine = self._fine
        coarse = self._coarse
        spaced = self._spaced
        last = ends - 1
        fine_suffix, coarse_suffix = (
            (prefix[last] - prefix[starts]) * self._unwind[starts]
            for prefix in self._rolled
        )
        digit_counts = np.minimum(self._digits[ends] - self._digits[starts], 35)
        parity = self._digits[ends] % 2
        passes_luhn = (
            self._checks[parity, ends] - self._checks[parity, starts]
        ) % 10 == 0
        space_counts = np.minimum(self._spaces[ends] - self._spaces[starts + 1], 8)
        templates = [
            (fine[starts], fine_suffix),
            (coarse[starts], coarse_suffix),
            (coarse[starts], coarse_suffix, digit_counts),
            (coarse[starts], coarse_suffix, passes_luhn, digit_counts >= 12),
            (coarse[starts], coarse_suffix, word[starts - 1]),
            (coarse[starts], coarse_suffix, word[starts - 2]),
            (fine[starts], fine_suffix, coarse[ends], spaced[ends]),
            (ends - starts,),
            (digit_counts,),
            (space_counts, self._at_signs[ends] - self._at_signs[starts]),
            (fine[starts - 1], spaced[starts], fine[starts]),
            (
                coarse[starts - 2],
                spaced[starts - 1],
                coarse[starts - 1],
                spaced[starts],
                coarse[starts],
            ),
            (fine[last], spaced[ends], fine[ends]),
            (
                coarse[last],
                spaced[ends],
                coarse[ends],
                spaced[ends + 1],
                coarse[ends + 1],
            ),
            (coarse[last - 1], spaced[last], coarse[last]),
            (word[last],),
            (word[starts - 2], word[starts - 1]),
        ]
        hashes = np.stack(
            [
                _combine_hashes(np.array([index]), *parts)
                for index, parts in enumerate(templates)
            ],
            axis=1,
        )
        return hashes.view(np.int64) & (NUM_FEATURE_BUCKETS - 1)


def _combine_hashes(*parts: np.ndarray) -> np.ndarray:
    combined = np.ones(1, np.uint64)
    for part in parts:
        combined = combined * ODD_MULTIPLIER + part.astype(np.uint64)
    return mix64(combined)
