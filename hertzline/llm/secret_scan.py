"""Detect and redact secrets using known patterns and assignments to sensitive identifiers.

Both operations run in a single pass without a shuffle. An Arrow regex prefilter selects the texts
that could contain a secret, and only those are lexed.
"""

import re
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hertzline.llm.assignments import find_sensitive_literals

MIN_SCORE = 0.5

# Maps each kind to (regex, minimum secret length). The last capture group holds the secret.
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        12,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 18),
    "hex": (re.compile(r"([0-9a-f]{16,})"), 16),
}
LITERAL, CONSTANT = "literal", "constant"
SECRET_KINDS = [*SECRET_PATTERNS, LITERAL, CONSTANT]

# Every secret pattern match and every assignment contains one of these.
_PREFILTER_PATTERN = r"[:=]|</|AKIA|[0-9a-f]{16}"
_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "name": pa.string(),
        "score": pa.float64(),
    }
)


class Finding(NamedTuple):
    """A secret at code point offsets [start, end). Only lexer findings have a name and score."""

    kind: str
    start: int
    end: int
    name: str | None = None
    score: float | None = None


def find_secrets(
    docs: DataFrame, min_score: float = MIN_SCORE, whole_matches: bool = False
) -> DataFrame:
    """Add a ``secrets`` array of the findings in each full text, sorted by start and then kind.

    The kinds are the keys of ``SECRET_PATTERNS``, then ``literal`` for a value assigned directly to
    a sensitive identifier, and ``constant`` for one found by constant propagation. Findings of
    different kinds may overlap. All rows are kept; a null or empty text yields an empty array.

    An ``assign`` finding spans only the value, or starts at the key if ``whole_matches`` is set.
    """
    scan = partial(scan_text, min_score=min_score, whole_matches=whole_matches)
    return docs.withColumn(
        "secrets", _apply_text_udf(scan, [], pa.list_(_FINDING_TYPE))
    )


def redact_secrets(
    docs: DataFrame, marker: str = "[REDACTED]", min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace secrets in ``text`` with ``marker``, merging overlaps. Other content is unchanged."""
    redacted = _apply_text_udf(
        lambda text: _redact(text, marker, min_score), None, pa.string()
    )
    return docs.withColumn("text", F.coalesce(redacted, "text"))


def scan_text(
    text: str, min_score: float = MIN_SCORE, whole_matches: bool = False
) -> list[Finding]:
    """Return the findings in one text. Each pattern yields its leftmost non-overlapping matches."""
    findings = [
        Finding(kind, *match.span(0 if whole_matches else pattern.groups))
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    for *literal, propagated in find_sensitive_literals(text, min_score):
        findings.append(Finding(CONSTANT if propagated else LITERAL, *literal))
    return sorted(
        findings,
        key=lambda finding: (
            finding.start,
            SECRET_KINDS.index(finding.kind),
            finding.end,
        ),
    )


def _redact(text: str, marker: str, min_score: float) -> str | None:
    """Return the redacted text, or None if no secrets are found."""
    segments, cursor = [], 0
    for finding in scan_text(text, min_score):
        if finding.start >= cursor:
            segments.append(text[cursor : finding.start])
        cursor = max(cursor, finding.end)
    return marker.join([*segments, text[cursor:]]) if segments else None


def _apply_text_udf(
    func: Callable[[str], object], default: object, return_type: pa.DataType
) -> Column:
    def apply(texts: pa.Array) -> pa.Array:
        results = [default] * len(texts)
        for row_idx in np.flatnonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)
        ):
            results[row_idx] = func(texts[row_idx].as_py())
        return pa.array(results, return_type)

    # Mark the UDF nondeterministic so that filter pushdown does not scan every text twice.
    text_udf = F.arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()
    return text_udf(F.col("text").cast("string"))
