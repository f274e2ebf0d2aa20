"""Find credentials in text by how little their surroundings explain them.

Patterns propose candidate strings. Each is compressed with zstandard behind
the text around it, in a compressor primed with a dictionary of common
identifiers; the bytes it adds are its novelty. Words and names that the
dictionary or the surroundings already hold cost next to nothing, random keys
cost nearly their full length.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Well-known credential forms, always reported: kind, pattern, group that is measured, its least length.
#: Letters of the key name may have either case.
KNOWN_FORMS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)

#: Any longer string that is assigned to a name with a word of access control in it, or follows such a word; reported only if it is novel.
SENSITIVE_CONTEXT = (
    r"""(?i:(?<![\w-])(?:(?=[\w-]*(?:auth|bearer|credential|secret|token|passw|passphrase|pass|pwd|signature|session_?id"""
    r"""|(?:access|account|api|encryption|master|private|signing)[_-]?key))[\w-]+["'\])]*[\x20\t]*(?::=|=>|[:=])[\x20\t]*"""
    r"""|(?:auth\w*|bearer|credentials?|private_?key|access_?key|client_?secret|signature|session_?id|pwd|pass|passphrase)["']?\x20))"""
    r"""["']?([A-Za-z0-9+/_.=~-]{16,})"""
)

#: Names that commonly stand around credentials and in their place.
COMMON_IDENTIFIERS = (
    "access account address admin api application args array auth authorization bearer boolean bucket bytes "
    "callback certificate changeme client client_id client_secret config connection const content context "
    "cookie credential data database default description development digest document domain email encoding "
    "endpoint environment example export false function getenv handler header headers host hostname http https "
    "identifier import index integer key length localhost login message method module name null number object "
    "option os.environ output package parameter params password path payload placeholder port private process.env "
    "production profile project property protocol public query redirect region request response result return "
    "secret self server service session settings signature source staging status string system table template "
    "test timestamp token true type undefined update uri url user username value variable version www your_api_key"
)

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,novelty:double>>"


Compress = Callable[[bytes], bytes]


def primed_compressor() -> Compress:
    """Compression that already knows the common identifiers."""
    words = zstandard.ZstdCompressionDict(COMMON_IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=words, write_content_size=False, write_dict_id=False).compress


def novelty(compress: Compress, text: str, start: int, end: int, context_chars: int) -> float:
    """Compressed bytes that ``text[start:end]`` adds to its surroundings, per byte of its own.

    Other copies of the string in the surroundings are blanked, with or without
    the punctuation at its ends: a repeated credential is as novel as a single one.
    """
    candidate = text[start:end]
    core = candidate.strip("+/_.=~-") or candidate
    reach, blank = context_chars + len(core), " " * len(core)
    before = text[max(0, start - reach) : start].replace(core, blank)[-context_chars:]
    after = text[end : end + reach].replace(core, blank)[:context_chars]
    around = (before + "\n" + after + "\n").encode()
    return (len(compress(around + candidate.encode())) - len(compress(around))) / len(candidate.encode())


def find_secrets(
    text: str | None, compress: Compress, min_novelty: float = 0.7, context_chars: int = 256
) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, novelty)`` of one text, by start and then in the order of the kinds."""
    text = text or ""
    found, taken = [], []
    for order, (kind, pattern, group, least) in enumerate(KNOWN_FORMS):
        for match in re.finditer(pattern, text, re.ASCII):
            if match.end(group) - match.start(group) >= least:
                score = novelty(compress, text, *match.span(group), context_chars)
                found.append((match.start(), order, kind, match.end(), score))
                taken.append(match.span())
    taken, passed, reach = sorted(taken), 0, 0
    for match in re.finditer(SENSITIVE_CONTEXT, text, re.ASCII):
        start, end = match.span(1)
        while passed < len(taken) and taken[passed][0] <= start:
            reach, passed = max(reach, taken[passed][1]), passed + 1
        if end > reach:
            score = novelty(compress, text, start, end, context_chars)
            if score >= min_novelty:
                found.append((start, len(KNOWN_FORMS), "novel", end, score))
    return [(kind, start, end, score) for start, _, kind, end, score in sorted(found)]


def secret_spans(text: Column, min_novelty: float = 0.7, context_chars: int = 256) -> Column:
    """Array of ``(kind, start, end, novelty)``: the credentials in a text column.

    Offsets count code points, the end excluded. Strings of a known form
    (``assign``, ``access``, ``hex``) are always reported with their novelty;
    other strings in a sensitive context are reported as ``novel`` when they
    add at least ``min_novelty`` compressed bytes per byte to the
    ``context_chars`` characters on each side. Null and empty texts have
    none. Texts are scanned whole.
    """

    @F.pandas_udf(SPAN_TYPE)
    def of(texts: pd.Series) -> pd.Series:
        compress, names = primed_compressor(), ("kind", "start", "end", "novelty")
        return pd.Series(
            [[dict(zip(names, span)) for span in find_secrets(text, compress, min_novelty, context_chars)] for text in texts], dtype=object
        )

    return of(text)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, secrets)``, one row per input row; see ``secret_spans``. Other columns are ignored."""
    return docs.select(id_col, secret_spans(F.col(text_col)).alias("secrets"))


def redacted(text: str | None, spans: list[tuple[str, int, int, float]]) -> str | None:
    """``text`` with every span, overlapping ones merged, replaced by its kind in brackets."""
    parts, at = [], 0
    for kind, start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:] if spans else text


def redact_secrets(text: Column, min_novelty: float = 0.7, context_chars: int = 256) -> Column:
    """A text column with its credentials replaced by their kind in brackets; null stays null."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        compress = primed_compressor()
        return pd.Series([redacted(text, find_secrets(text, compress, min_novelty, context_chars)) for text in texts], dtype=object)

    return of(text)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
