"""Secrets in texts: assigned passwords and keys, access keys, long hexadecimal strings and tokens with a checksum.

An Aho-Corasick automaton finds the keywords of all kinds in one pass; a kind's regular expression is tried only at
its hits. Tokens that carry a checksum count only if it is right, so look-alikes are left alone.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "github", "npm")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
#: Keywords in lower case, and the kind they point to.
_KEYWORDS = {"password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign", "api_key": "assign",
             "akia": "access", "ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github", "npm_": "npm"}


def token_checksum(body: str) -> str:
    """The six characters that end such a token: the CRC-32 of the 30 before them, in base 62."""
    value, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = _DIGITS[digit] + out
    return out


def _checked(m: re.Match) -> bool:
    return token_checksum(m[1]) == m[2]


#: By kind, the expression tried at a hit and what a match must also fulfil.
_RULES: dict[str, tuple[re.Pattern, Callable[[re.Match], bool]]] = {
    "assign": (_ASSIGN, lambda m: len(m[1]) >= 6), "access": (_ACCESS, lambda m: len(m[0]) >= 20), "github": (_CHECKED, _checked), "npm": (_CHECKED, _checked)}


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in _KEYWORDS.items():
        found.add_word(word, (len(word), kind))
    found.make_automaton()
    return found


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in a text, by start, then in the order of ``KINDS``. Ends are exclusive."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if c.isascii() else c for c in text)
    hits = sorted((end - size + 1, kind) for end, (size, kind) in _automaton().iter(low))
    spans, over = [("hex", *m.span()) for m in _HEX.finditer(text)], dict.fromkeys(_RULES, 0)
    for start, kind in hits:
        pattern, holds = _RULES[kind]
        if start >= over[kind] and (m := pattern.match(text, start)):
            over[kind] = m.end()
            if holds(m):
                spans.append((kind, start, m.end()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with every secret replaced; overlapping ones become one mark."""
    out, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def _join(spans: Iterable[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        found = [find_secrets(x.as_py() or "") for x in part.column("text")]
        base = [[s for s in f if s[0] in BASE_KINDS] for f in found]
        counts = [pa.array([sum(s[0] == k for s in f) for f in base], pa.int64()) for k in BASE_KINDS]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), *counts, pa.array([hashlib.sha256(_join(f).encode()).hexdigest() for f in base], pa.string()),
             pa.array(map(_join, found), pa.string())], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, secrets by base kind, ``base_sha256`` and ``spans``.

    ``docs`` has ``doc_id`` and ``text`` (null counts as empty); other columns are ignored, and repeated rows are
    returned as often. ``spans`` lists kind:start:end in code points; ``base_sha256`` digests those of the base kinds.
    """
    shape = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scan, shape)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark, and ``n_chars``, if there is one, set anew."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            texts = [None if x is None else redact(x) for x in part.column("text").to_pylist()]
            at = part.schema.get_field_index("text")
            yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))

    out = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = F.when(F.col("text").isNotNull(), F.length("text").cast(kind)).otherwise(F.col("n_chars"))
        out = out.withColumn("n_chars", changed)
    return out.select(docs.columns)
