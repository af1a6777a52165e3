"""Secret scan: sure credentials by pattern, weak ones only next to their complementary parts.

A key alone may be any identifier, but a key beside an account name or an
endpoint is a credential.  Parts of the three sorts are found on their own, then
an interval join links those that lie within one scope of the text.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import text_function
from tillroll.session import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "identifier", "key", "endpoint")
MIN_VALUE = 8

# Parts that are no secret on their own.
IDENTIFIER = re.compile(
    r"""(?<![A-Za-z0-9])(?:user(?:name)?|login|account|client_?id|(?<!secret_)access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
    re.IGNORECASE | re.ASCII,
)
KEY = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}={0,2}", re.ASCII)
ENDPOINT = re.compile(
    r"""(?<![A-Za-z0-9])(?:(?:https?|s3|ftp|jdbc:[a-z]+|postgres|mysql|redis|mongodb)://[^\s"'<>]{4,}|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._-]{4,})""",
    re.IGNORECASE | re.ASCII,
)
#: Characters between a weak key and the part that makes it a credential.
SCOPE = 200

Span = tuple[int, int, str]


def sure_spans(text: str) -> list[Span]:
    """Spans that are secrets by themselves."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def linked_spans(text: str, sure: list[Span]) -> list[Span]:
    """Weak keys that have an identifier or an endpoint within SCOPE, with those parts."""
    taken = sorted(sure)
    starts = [s for s, _, _ in taken]
    furthest = list(accumulate((end for _, end, _ in taken), max))

    def free(start: int, end: int) -> bool:
        k = bisect_left(starts, end)
        return not k or furthest[k - 1] <= start

    keys = [(m.start(), m.end(), "key") for m in KEY.finditer(text) if free(m.start(), m.end())]
    if not keys:
        return []
    parts = [(m.start(), m.end(), "identifier") for m in IDENTIFIER.finditer(text)]
    parts += [(m.start(), m.end(), "endpoint") for m in ENDPOINT.finditer(text)]
    parts += [span for span in sure if span[2] == "access"]
    # A part counts before a key by its end and after it by its start, so each has an order of its own.
    by_start, by_end = sorted(parts), sorted(parts, key=itemgetter(1))
    part_starts, part_ends = [p[0] for p in by_start], [p[1] for p in by_end]
    linked: set[Span] = set()
    for key in keys:
        near = by_end[bisect_left(part_ends, key[0] - SCOPE) : bisect_right(part_ends, key[0])]
        near += by_start[bisect_left(part_starts, key[1]) : bisect_right(part_starts, key[1] + SCOPE)]
        if near:
            linked.update((key, *near))
    return [span for span in linked if span[2] != "access"]


def listed(spans: list[Span]) -> str:
    """Spans as kind:start:end by start, then kind, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))


def _scan(text: str | None) -> tuple:
    text = text or ""
    sure = sure_spans(text)
    counts = [sum(kind == k for _, _, kind in sure) for k in KINDS[:3]]
    return *counts, listed(sure), listed(sure + linked_spans(text, sure))


def find_secrets(text: str) -> Column:
    """Struct of counts of sure secrets, their spans, and all spans of a text column.  NULL counts as empty."""
    return text_function(lambda: _scan, "n_assign long, n_access long, n_hex long, sure string, spans string")(text)


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the sure spans, and all spans."""
    docs = read_table(spark, sf_dir, "documents")
    found = docs.select("doc_id", find_secrets("text").alias("s"))
    return found.select("doc_id", "s.n_assign", "s.n_access", "s.n_hex", F.sha2("s.sure", 256).alias("base_sha256"), "s.spans")
