"""Allow and block rules for URLs, all simulated at once by a bit-parallel automaton.

Each rule is a glob over the URL's host and path. Its positions are bits of one long state word, and one shift, one
AND and one OR per character move every rule of every URL in a batch (Shift-And, with wildcards as bits that stay).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clinirank.llm.texts import slices, text_bytes

_HOST_END, _PATH_END = re.compile("[/?#]"), re.compile("[?#]")
_ONE = np.uint64(1)


def split_url(url: str | None) -> tuple[str, str]:
    """Host, A-Z lower-cased, and path of a URL; both empty if it is null or has no ``://``."""
    rest = (url or "").partition("://")[2]
    end = m.start() if (m := _HOST_END.search(rest)) else len(rest)
    stop = m.start() if (m := _PATH_END.search(rest, end)) else len(rest)
    return rest[:end].encode().lower().decode(), rest[end:stop]


class RuleAutomaton:
    """Rules (verdict, host, path) compiled into masks of as many 64-bit words as they need.

    A rule fits its host and all subdomains when the URL's path starts with the rule's. In both parts ``*`` stands
    for any characters but ``/`` and ``?`` for one of them. Of several that fit, the longest wins, then the first.
    """

    def __init__(self, rules: Sequence[tuple[str, str, str]]):
        self.rules = sorted(rules, key=lambda r: -len(r[1] + r[2]))
        starts, accepts, steps, stays = [], [], [], []
        for _, host, path in self.rules:
            starts.append(len(steps))
            steps.append(None)
            stays.append("segment")
            for c in f".{host}{path}".encode():
                if c == ord("*"):
                    stays[-1] = "segment"
                else:
                    steps.append(c)
                    stays.append("")
            stays[-1] = "all"
            accepts.append(len(steps) - 1)
        words = len(steps) // 64 + 1
        self.begin, self.step, self.stay = np.zeros(words, np.uint64), np.zeros((256, words), np.uint64), np.zeros((256, words), np.uint64)
        self.accepts = [(a // 64, np.uint64(a % 64)) for a in accepts]
        for s in starts:
            self.begin[s // 64] |= _ONE << np.uint64(s % 64)
        other = np.arange(256) != ord("/")
        for k, (c, loop) in enumerate(zip(steps, stays)):
            word, bit = k // 64, _ONE << np.uint64(k % 64)
            if c is not None:
                self.step[other if c == ord("?") else c, word] |= bit
            if loop:
                self.stay[other if loop == "segment" else slice(None), word] |= bit

    def match(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of the winning rule in ``rules`` for each text of ``.host/path``, or -1."""
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        at, sizes = offsets[:-1][order], sizes[order]
        state = np.tile(self.begin, (len(sizes), 1))
        for t in range(int(sizes[0]) if len(sizes) else 0):
            n = int(np.searchsorted(-sizes, -t, side="left"))
            chars, now = data[at[:n] + t], state[:n]
            moved = now << _ONE
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = moved & self.step[chars] | now & self.stay[chars]
        found = np.full(len(sizes), -1)
        for k, (word, bit) in reversed(list(enumerate(self.accepts))):
            found[order[(state[:, word] >> bit & _ONE).astype(bool)]] = k
        return found


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, the winning ``rule`` and its ``verdict``.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored and repeated rows are returned as often. A URL
    that no rule fits has a null rule and the ``default`` verdict; so has one that is null or not absolute.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = RuleAutomaton(rules)
        for part in slices(batches, "url"):
            hosts, paths = zip(*map(split_url, part.column("url").to_pylist()))
            found = automaton.match(*text_bytes(pa.array([f".{h}{p}" for h, p in zip(hosts, paths)], pa.string())))
            won = [automaton.rules[k] if k >= 0 else None for k in found.tolist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), pa.array(hosts, pa.string()), pa.array(paths, pa.string()),
                 pa.array([r and r[1] + r[2] for r in won], pa.string()), pa.array([r[0] if r else default for r in won], pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url").mapInArrow(run, f"page_id {kind}, host string, path string, rule string, verdict string")
