"""Regex-based secret detection for credential assignments, access key IDs and long hex strings."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Span(NamedTuple):
    """The location of a secret in its text, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


_KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"

# Maps each kind to (regex, minimum secret length). The regex's capture group is the secret.
PATTERNS = {
    "assign": (
        rf"""(?i:{_KEYWORD_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}


def find_pattern_spans(
    texts: pa.Array, whole_matches: bool = False
) -> list[list[Span]]:
    """Return each text's secret spans, sorted by start offset and then by kind in ``PATTERNS`` order.

    Matches of the same kind are leftmost and non-overlapping. An assignment's span covers only its value. With
    ``whole_matches`` it starts at the keyword, such as ``password``.
    """
    group = 0 if whole_matches else 1
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in PATTERNS.items():
        # Prefilter with Arrow, which cannot list matches but is much faster at finding the texts that have one.
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            spans_by_row[row] += [
                Span(kind, *match.span(group))
                for match in matches
                if len(match[1]) >= min_length
            ]
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]
