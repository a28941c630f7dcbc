"""Secrets in text: known forms, and strings that compress too badly to be words.

Known forms are assignments to password-like names, cloud access keys and long
hexadecimal strings. Further candidates are long strings close after a
sensitive word. A candidate's novelty is the number of bytes it adds to the
compressed text around it, with a dictionary of common code and identifiers
loaded into the compressor. Words, paths and repeated identifiers add little;
random secrets add almost their full information.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import zstandard
from pyspark.sql import DataFrame

from lakeloom.llm.arrow import map_texts

KINDS = ("assign", "access", "hex", "novel")

_NAMES = r"password|passwd|secret|token|api_?key"
_ASSIGN = re.compile(rf"(?i:({_NAMES}))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_LONG_HEX = re.compile(r"[0-9a-f]{32,}")
_SENSITIVE = re.compile(rf"(?i:{_NAMES}|credential|private_?key|auth|bearer|signature)", re.ASCII)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
LEAST = 16  # characters of a candidate

# Code and identifiers that surround secrets, to prime the compressor.
PRIMER = b"""import os from config import settings export const function return this.self.
def __init__(self, username, password, client_id, client_secret, access_token, refresh_token):
os.environ.get("DATABASE_URL") process.env.API_KEY Authorization: Bearer Content-Type: application/json
private_key public_key secret_key access_key_id secret_access_key aws_session_token credentials
signature authentication authorization connection_string configuration development production
example placeholder your-api-key-here changeme undefined null true false localhost 127.0.0.1
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 the and that with from this have
"""
REACH = 48  # characters between a sensitive word and a candidate
AROUND = 256  # characters of surrounding text that the candidate is compared with


def surroundings(text: str, start: int, end: int, near: list[tuple[int, int]]) -> str:
    """The text around a candidate, without its other uses after a sensitive word.

    ``near`` has the bounds of all strings after sensitive words, in order. A
    secret that is used twice is still new to the rest of the text; a string that
    also stands elsewhere is an identifier.
    """
    low, high = max(0, start - AROUND), end + AROUND
    core = text[start:end].strip("+/_=-")
    parts, at = [], low
    for s, e in near[max(0, bisect_left(near, (low, 0)) - 1) : bisect_left(near, (high, 0))]:
        if s == start or (core and text.find(core, s, e) >= 0):
            parts.append(text[at : max(at, s)])
            at = max(at, e)
    return "".join([*parts, text[at:high]])


def merged(spans: list[tuple]) -> list[tuple[int, int]]:
    """The runs that overlapping ``(start, end, ...)`` make up, in order."""
    runs: list[tuple[int, int]] = []
    for start, end, *_ in sorted(spans):
        if runs and start < runs[-1][1]:
            runs[-1] = runs[-1][0], max(runs[-1][1], end)
        else:
            runs.append((start, end))
    return runs


class SecretScanner:
    """Finds secrets in one text at a time; each task makes its own."""

    def __init__(self, min_bytes_per_char: float = 0.55):
        self.least = min_bytes_per_char
        primer = zstandard.ZstdCompressionDict(PRIMER, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.size = zstandard.ZstdCompressor(level=3, dict_data=primer, write_content_size=False).compress

    def novelty(self, around: str, candidate: str) -> float:
        """Compressed bytes that ``candidate`` adds to ``around``, per character."""
        plain = around.encode("utf-8", "replace")
        more = len(self.size(plain + candidate.encode())) - len(self.size(plain))
        return more / len(candidate)

    def candidates(self, text: str) -> list[tuple[int, int]]:
        """Bounds of the long strings that start at most ``REACH`` characters after a sensitive word."""
        found, at = [], 0
        for word in _SENSITIVE.finditer(text):
            at, last = max(at, word.end()), word.end() + REACH
            # The search ends where the last string in reach has its shortest form.
            while at <= last and (seen := _CANDIDATE.search(text, at, last + LEAST)):
                found.append(_CANDIDATE.match(text, seen.start()).span())
                at = found[-1][1]
        return found

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        """``(start, end, kind)`` by start, then kind in the order of ``KINDS``."""
        found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
        found += [(*m.span(), "hex") for m in _LONG_HEX.finditer(text)]
        known, near = merged(found), self.candidates(text)
        for start, end in near:
            before = bisect_left(known, (end, 0))  # known spans that start before the end
            covered = before and known[before - 1][1] > start
            if not covered and self.novelty(surroundings(text, start, end, near), text[start:end]) >= self.least:
                found.append((start, end, "novel"))
        return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, secrets)`` for every row: an array of ``(start, end, kind)``.

    Positions count characters, ends exclusive. Spans of different kinds may
    overlap. A null or empty text has none.
    """

    def kernel():
        scan = SecretScanner().spans
        return lambda text: ([dict(zip(("start", "end", "kind"), s)) for s in scan(text)],)

    schema = "secrets array<struct<start: bigint, end: bigint, kind: string>>"
    return map_texts(docs, id_col, text_col, schema, kernel)


def redact(text: str, spans: list[tuple[int, int, str]], mark: str = "[secret]") -> str:
    """``text`` with each run of overlapping spans replaced by ``mark``."""
    parts, at = [], 0
    for start, end, _ in sorted(spans):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, text)`` for every row, with each secret replaced by a mark."""

    def kernel():
        scan = SecretScanner().spans
        return lambda text: (redact(text, scan(text)),)

    return map_texts(docs, id_col, text_col, "text string", kernel)
