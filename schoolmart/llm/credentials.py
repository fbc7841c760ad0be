"""Detect secrets in text and link the parts of multipart credentials.

A credential has up to three parts: an *identifier*, a *secret* and an *endpoint*. Matches of strong
patterns are always reported. Weak patterns, such as a user name, a short password or a host, are
common in harmless text, so they are reported only when an interval join finds a complementary part
nearby in the same scope. A scope ends at a blank line or a ``[section]`` heading. Secrets pair with
identifiers and endpoints; identifiers and endpoints do not pair with each other.

Scopes never span documents, so the join merges sorted intervals within the task that reads the
text and needs no shuffle.

Edge cases: each row is scanned independently, regardless of its id. A null text is treated as empty
and has no findings. An input column with the same name as an output column is overwritten; all
other columns pass through.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmart.llm.tasks import map_text_column

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 300


@dataclass(frozen=True)
class DetectionRule:
    """A regex rule whose ``value`` group must match at least ``min_length`` characters.

    ``hint`` is a prefilter that Arrow evaluates much faster. Every text that matches the rule also
    matches ``hint``.
    """

    kind: str
    role: str
    strong: bool
    pattern: str
    hint: str
    min_length: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAME = r"(?i:password|passwd|secret|token|api_?key)" + _ASSIGNMENT_PATTERN
_PASSWORD_NAME = (
    r"(?i:password|passwd|passphrase|pwd|secret|token|api_?key)" + _ASSIGNMENT_PATTERN
)
_USER_NAME = (
    r"(?i:user(?:_?name|_?id)?|uid|login|(?:client|account|key)_?id)"
    + _ASSIGNMENT_PATTERN
)
_HOST_NAME = r"(?i:host(?:name)?|server|endpoint)" + _ASSIGNMENT_PATTERN
_PLAIN_VALUE = r"""(?P<value>[^\s"',;&<>]+)"""
_KEY_CHAR = "[A-Za-z0-9+/_-]"
_MIXED_CASE_WITH_DIGIT = "".join(
    f"(?={_KEY_CHAR}*?[{char_range}])" for char_range in ("a-z", "A-Z", "0-9")
)
_IP_ADDRESS = r"\b\d{1,3}(?:\.\d{1,3}){3}(?::\d{1,5})?\b"

# Findings with the same start offset are listed in this order.
RULES = (
    DetectionRule(
        "assign",
        SECRET,
        True,
        _SECRET_NAME + "(?P<value>[A-Za-z0-9+/_.=-]+)",
        _SECRET_NAME,
        12,
    ),
    DetectionRule("access", IDENTIFIER, True, "(?P<value>AKIA[A-Z0-9]+)", "AKIA", 18),
    DetectionRule("hex", SECRET, True, "(?P<value>[0-9a-f]{16,})", "[0-9a-f]{16}"),
    DetectionRule(
        "password", SECRET, False, _PASSWORD_NAME + _PLAIN_VALUE, _PASSWORD_NAME, 4
    ),
    DetectionRule(
        "userinfo", SECRET, False, r"(?<=://)(?P<value>[^\s/:@]+:[^\s/@]+)(?=@)", "://"
    ),
    DetectionRule(
        "key",
        SECRET,
        False,
        f"(?<!{_KEY_CHAR})(?={_KEY_CHAR}{{20}}){_MIXED_CASE_WITH_DIGIT}"
        f"(?P<value>{_KEY_CHAR}+={{0,2}})",
        f"[0-9]{_KEY_CHAR}{{9}}|{_KEY_CHAR}{{10}}[0-9]",
    ),
    DetectionRule("user", IDENTIFIER, False, _USER_NAME + _PLAIN_VALUE, _USER_NAME, 2),
    DetectionRule("host", ENDPOINT, False, _HOST_NAME + _PLAIN_VALUE, _HOST_NAME, 2),
    DetectionRule(
        "url",
        ENDPOINT,
        False,
        r"""\b(?P<value>[a-z][a-z0-9+]{1,20}://[^\s"'<>]+)""",
        "://",
    ),
    DetectionRule("address", ENDPOINT, False, f"(?P<value>{_IP_ADDRESS})", _IP_ADDRESS),
)
STRONG_KINDS = tuple(rule.kind for rule in RULES if rule.strong)

_PATTERNS = [re.compile(rule.pattern, re.ASCII) for rule in RULES]
_SCOPE_BREAK = re.compile(r"\n(?=[ \t\r]*\n|\[[\w .-]+\][ \t\r]*\n)")
_FINDINGS_SCHEMA = (
    "array<struct<kind:string, role:string, start:int, end:int, linked_start:int>>"
)


class _RuleMatch(NamedTuple):
    start: int
    rule_number: int
    end: int
    scope: int

    @property
    def rule(self) -> DetectionRule:
        return RULES[self.rule_number]


def scan_credentials(documents: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Add a ``findings`` column with the spans detected in ``text``, ordered by start offset.

    Each finding has a ``kind``, a ``role``, a ``start`` and an exclusive ``end`` in code points.
    ``linked_start`` is the start of the nearest complementary part within ``reach`` code points,
    or null if there is none.
    """
    scan_fn = partial(_scan_texts, reach=reach)
    findings = map_text_column(
        documents.sparkSession, F.col("text"), scan_fn, _FINDINGS_SCHEMA
    )
    return documents.withColumn("findings", findings)


def _scan_texts(texts: pa.Array, reach: int) -> list[list[dict]]:
    hint_masks = {
        hint: pc.match_substring_regex(texts, hint).to_numpy(zero_copy_only=False)
        for hint in {rule.hint for rule in RULES}
    }
    candidate_mask = np.array([hint_masks[rule.hint] for rule in RULES])
    is_strong_or_secret = [rule.strong or rule.role == SECRET for rule in RULES]
    findings: list[list[dict]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(candidate_mask[is_strong_or_secret].any(axis=0)):
        matches = sorted(
            _parts(texts[row].as_py(), np.flatnonzero(candidate_mask[:, row]).tolist())
        )
        findings[row] = _link_matches(list(_drop_nested_weak_matches(matches)), reach)
    return findings


def _parts(text: str, rule_indices: Sequence[int]) -> Iterator[_RuleMatch]:
    scope_breaks = [match.start() for match in _SCOPE_BREAK.finditer(text)]
    for rule_index in rule_indices:
        for match in _PATTERNS[rule_index].finditer(text):
            if len(match["value"]) >= RULES[rule_index].min_length:
                yield _RuleMatch(
                    match.start(),
                    rule_index,
                    match.end(),
                    bisect_right(scope_breaks, match.start()),
                )


def _drop_nested_weak_matches(matches: Sequence[_RuleMatch]) -> Iterator[_RuleMatch]:
    """Drop weak matches that start inside an earlier match with the same role."""
    max_end_by_role = dict.fromkeys((IDENTIFIER, SECRET, ENDPOINT), 0)
    for match in matches:
        role = match.rule.role
        if match.rule.strong or match.start >= max_end_by_role[role]:
            yield match
            max_end_by_role[role] = max(max_end_by_role[role], match.end)


def _link_matches(matches: Sequence[_RuleMatch], reach: int) -> list[dict]:
    secrets = [match for match in matches if match.rule.role == SECRET]
    non_secrets = [match for match in matches if match.rule.role != SECRET]
    links = dict(_find_nearest_partners(secrets, non_secrets, reach)) | dict(
        _find_nearest_partners(non_secrets, secrets, reach)
    )
    return [
        {
            "kind": match.rule.kind,
            "role": match.rule.role,
            "start": match.start,
            "end": match.end,
            "linked_start": links.get(match),
        }
        for match in matches
        if match.rule.strong or match in links
    ]


def _find_nearest_partners(
    matches: Sequence[_RuleMatch], partners: Sequence[_RuleMatch], reach: int
) -> Iterator[tuple[_RuleMatch, int]]:
    """Pair each match with the start of its nearest partner in the same scope within ``reach``.

    This interval join checks only two candidates per match: the first partner that starts after
    it, and the last-ending partner among those that start before its end. This avoids enumerating
    all pairs in a scope with many matches.
    """
    starts = [partner.start for partner in partners]
    running_max_by_end = list(
        accumulate(partners, lambda a, b: b if b.end >= a.end else a)
    )
    for match in matches:
        split = bisect_left(starts, match.end)
        distances = [
            (
                max(partner.start - match.end, match.start - partner.end, 0),
                partner.start,
            )
            for partner in (
                *running_max_by_end[max(split - 1, 0) : split],
                *partners[split : split + 1],
            )
            if partner.scope == match.scope
        ]
        if distances and min(distances)[0] <= reach:
            yield match, min(distances)[1]
