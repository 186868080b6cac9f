"""Detect credentials in texts by regex matching, and by decoding candidates and validating their structure."""

import base64
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from studyhall.llm.key_formats import is_signed_token, has_key_header, match_private_key
from studyhall.llm.runtime import Columns, per_text, expand_struct
from studyhall.llm.texts import text_bytes

PATTERN_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = (
    "signed_token",
    "rsa_key",
    "ec_key",
    "pkcs8_key",
    "encrypted_key",
    "openssh_key",
)
MIN_ASSIGNED_LENGTH = 12

_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
_HEX_STRING = r"[0-9a-f]{16,}"
_JWT = r"\be[wy][A-Za-z0-9_-]{14,}\.[A-Za-z0-9_-]*\.[A-Za-z0-9_-]{40,}"
# Equivalent of ``_JWT`` for a backtracking engine, which must try each run of characters only once to stay linear.
_JWT_CANDIDATE = re.compile(
    r"(?<![\w-])[\w-]{16,}+(?=(\.[\w-]*+\.[\w-]{40,}+))", re.ASCII
)
_JWT_PREFIX = re.compile(r"\be[wy][\w-]{14}", re.ASCII)
# Encoded prefix of a DER sequence or an OpenSSH key. The rest may be line-wrapped, including inside a JSON string.
_BASE64_KEY = r"(?:M[A-I]|b3Bl)[A-Za-z0-9+/]{28}"
_HEX_KEY = r"30[0-9A-Fa-f]{30}"
_LINE_BREAK = r"(?:\r?\n[\x20\t]*|(?:\\r)?\\n|\x20)"
# A whole base64-encoded PEM file, as found in config files; "-----BEGIN" always encodes to the same prefix.
_ENCODED_PEM = r"LS0tLS1CRUdJT[A-Za-z0-9+/]+"

type Finding = tuple[str, int, int]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``: each finding's ``kind``, ``start`` and ``end`` (code points, end exclusive), in text order.

    ``PATTERN_KINDS`` covers a value of 12 or more characters assigned to a name like ``password``, an access key ID,
    and 16 or more lowercase hex digits. ``CONFIRMED_KINDS`` are reported only if they decode from base64 or hex to a
    well-formed private key or signed token, which excludes public keys, certificates and similar false positives.
    Findings of different kinds may overlap; ties on start position follow the order of these lists.

    Each text is scanned in full, in linear time. Null or empty texts have no secrets. IDs are ignored, so duplicate rows
    get identical results. Empty input gives empty output. An existing ``secrets`` column is renamed ``input_secrets``.
    """
    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return expand_struct(docs, per_text(_scan_texts, schema, text_bytes()))


def _scan_texts(texts: pa.Array) -> Columns:
    findings: list[list[Finding]] = [[] for _ in range(len(texts))]
    for pattern, finder in _FINDERS.items():
        # Prefilter with Arrow's regex engine, which is much faster than Python's and rules out most texts.
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
        ):
            findings[row] += finder(
                re.compile(pattern, re.ASCII),
                texts[row].as_py().decode(errors="replace"),
            )
    kinds = (*PATTERN_KINDS, *CONFIRMED_KINDS)
    return [
        [
            sorted(
                row_findings, key=lambda finding: (finding[1], kinds.index(finding[0]))
            )
            for row_findings in findings
        ]
    ]


def _make_regex_finder(
    classify: Callable[[re.Match], str | None],
) -> Callable[[re.Pattern, str], Iterator[Finding]]:
    return lambda pattern, text: (
        (kind, *match.span())
        for match in pattern.finditer(text)
        if (kind := classify(match))
    )


def _find_signed_tokens(_: re.Pattern, text: str) -> Iterator[Finding]:
    end = 0
    for candidate in _JWT_CANDIDATE.finditer(text):
        prefix = candidate.start() >= end and _JWT_PREFIX.search(
            text, *candidate.span()
        )
        if prefix and is_signed_token(text[prefix.start() : candidate.end(1)]):
            end = candidate.end(1)
            yield "signed_token", prefix.start(), end


@dataclass(frozen=True)
class _Encoding:
    """A binary-to-text encoding."""

    character: str
    bits_per_character: int
    decode: Callable[[str], bytes]

    def keys(self, pattern: re.Pattern, text: str) -> Iterator[Finding]:
        """Yield candidates that decode to a private key. Its length fields set the end, regardless of trailing text."""
        span_pattern = re.compile(
            f"(?:{self.character}{{30,}}+{_LINE_BREAK})*+{self.character}*"
        )
        position, span = 0, None
        while prefix := pattern.search(text, position):
            start = prefix.start()
            position = prefix.start() + 1
            if has_key_header(self.decode(prefix[0])):
                if span is None or start >= span.end:
                    span = _EncodedSpan(self, span_pattern.match(text, start))
                if key := span.key_at(start):
                    kind, position = key
                    yield kind, start, position


class _EncodedSpan:
    """Encoded text, possibly line-wrapped. Decoding is cached per alignment and shared by all candidates in the span."""

    def __init__(self, encoding: _Encoding, match: re.Match):
        parts = re.split(f"({_LINE_BREAK})", match[0])
        digits = "".join(parts[::2])
        self.end = match.end()
        self._bits = encoding.bits_per_character
        self._line_starts = [*accumulate(map(len, parts), initial=match.start())][::2]
        self._digits_before = [*accumulate(map(len, parts[::2]), initial=0)]
        self._decoded_from = cache(
            lambda alignment: memoryview(encoding.decode(digits[alignment:]))
        )

    def key_at(self, start: int) -> tuple[str, int] | None:
        """Return the kind and end offset of the key at text offset ``start``, or None if no key starts there."""
        line = bisect_right(self._line_starts, start) - 1
        start_digit = self._digits_before[line] + start - self._line_starts[line]
        # Four digits decode to a whole number of bytes in both base64 and hex.
        if not (
            key := match_private_key(
                self._decoded_from(start_digit % 4)[
                    start_digit // 4 * self._bits // 2 :
                ]
            )
        ):
            return None
        end_digit = start_digit - (-8 * key[1] // self._bits)
        line = bisect_left(self._digits_before, end_digit) - 1
        return key[0], self._line_starts[line] + end_digit - self._digits_before[line]


_BASE64 = _Encoding(
    "[A-Za-z0-9+/]",
    6,
    lambda text: base64.b64decode(text[: len(text) - (len(text) % 4 == 1)] + "=="),
)
_HEX = _Encoding(
    "[0-9A-Fa-f]", 4, lambda text: bytes.fromhex(text[: len(text) // 2 * 2])
)


def _detect_encoded_key_kind(encoded: re.Match) -> str | None:
    keys = _BASE64.keys(
        re.compile(_BASE64_KEY), _BASE64.decode(encoded[0]).decode(errors="replace")
    )
    return next((kind for kind, _, _ in keys), None)


_FINDERS = {
    _ASSIGNMENT: _make_regex_finder(
        lambda match: "assign" if len(match[1]) >= MIN_ASSIGNED_LENGTH else None
    ),
    _ACCESS_KEY: _make_regex_finder(lambda match: "access"),
    _HEX_STRING: _make_regex_finder(lambda match: "hex"),
    _JWT: _find_signed_tokens,
    _BASE64_KEY: _BASE64.keys,
    _HEX_KEY: _HEX.keys,
    _ENCODED_PEM: _make_regex_finder(_detect_encoded_key_kind),
}
