"""Allow and block rules for urls, matched in a trie.

A rule is ``host/path``. It fits its host and all subdomains, for urls whose
path starts with the rule's path. The trie branches on host labels from the
right (``org``, ``example``), then on path segments; its last segment may match
the beginning of a url's segment. The longest match decides: the more host
labels, then the more path. Where the same rule is both allowed and blocked, it
blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from lakeloom.llm.arrow import map_texts

_HOST_AND_PATH = re.compile(r"([^/?#]*)([^?#]*)")
_ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split_url(url: str) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    _, found, rest = url.partition("://")
    host, path = _HOST_AND_PATH.match(rest).groups() if found else ("", "")
    return host.translate(_ASCII_LOWER), path


class UrlTrie:
    """Rules as nested dictionaries: host labels, then path segments."""

    def __init__(self, allow: Iterable[str], block: Iterable[str]):
        self.root: dict = {"labels": {}}
        for verdict, rules in (("allow", allow), ("block", block)):
            for rule in rules:
                self._add(rule, verdict)

    def _add(self, rule: str, verdict: str) -> None:
        host, _, path = rule.partition("/")
        node = self.root
        for label in reversed(host.translate(_ASCII_LOWER).split(".")):
            node = node["labels"].setdefault(label, {"labels": {}})
        node = node.setdefault("paths", {"segments": {}, "starts": {}})
        *whole, start = path.split("/")
        for segment in whole:
            node = node["segments"].setdefault(segment, {"segments": {}, "starts": {}})
        node["starts"][start] = (rule, verdict)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The rule that decides, and its verdict."""
        best, node = None, self.root
        for label in reversed(host.split(".")):
            node = node["labels"].get(label)
            if node is None:
                break
            if "paths" in node and path.startswith("/"):
                best = self._match_path(node["paths"], path[1:].split("/")) or best
        return best

    @staticmethod
    def _match_path(node: dict, segments: list[str]) -> tuple[str, str] | None:
        best = None
        for segment in segments:
            fits = [s for s in node["starts"] if segment.startswith(s)]
            if fits:
                best = node["starts"][max(fits, key=len)]
            node = node["segments"].get(segment)
            if node is None:
                break
        return best


def judge_urls(
    pages: DataFrame,
    allow: Iterable[str],
    block: Iterable[str],
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
    max_rules: int = 1_000_000,
) -> DataFrame:
    """``(id_col, host, path, rule, verdict)`` for every row of ``pages``.

    ``default`` is the verdict where no rule fits (``rule`` is then null), as for
    null urls and urls without ``://``. The trie is sent to every task, so more
    than ``max_rules`` rules are refused: judge with parts of such a list in turn.
    """
    allow, block = list(allow), list(block)
    if len(allow) + len(block) > max_rules:
        raise ValueError(f"{len(allow) + len(block)} rules are more than max_rules={max_rules}")
    shared = pages.sparkSession.sparkContext.broadcast(UrlTrie(allow, block))

    def kernel():
        trie = shared.value

        def judge(url: str) -> tuple:
            host, path = split_url(url)
            return host, path, *(trie.match(host, path) or (None, default))

        return judge

    return map_texts(pages, id_col, url_col, "host string, path string, rule string, verdict string", kernel)
