"""Passages of whole lines that occur in many places, removed everywhere but once.

A text's lines are grouped into chunks whose borders depend on the lines themselves: a rolling hash over the last two
line hashes decides where a chunk ends, so the same lines are mostly cut alike wherever they stand. Chunks of several
lines that occur again are removed. At the ends of a passage, and in one of very few lines, chunks also hold lines from
around it. A second pass finds what they leave there of passages with 50 words or more: it compares the shortest runs of
that length from each line on and up to each line, among which every line of such a passage lies in one within the
passage. Runs that lose all their lines with chunks are left out; their places tell which, so texts are moved only to
compare them and to take lines out. Runs with equal hashes are compared byte by byte before one is removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinirank.llm.texts import slices, store

_WORDS = 50
_LINES = 3
_TURN = 0x9E3779B97F4A7C15


def long_runs(counts: list[int], words: int = _WORDS) -> list[tuple[int, int]]:
    """First and last line of the shortest runs of ``words`` words from each line on and up to each line.

    ``counts`` has the words of each line. Runs neither start nor end with a line without words.
    """
    full = [k for k, n in enumerate(counts) if n]
    runs, start, total = [], 0, 0
    for last in full:
        total += counts[last]
        if total < words and start:
            runs.append((full[start - 1], last))
        while total >= words:
            runs.append((full[start], last))
            total -= counts[full[start]]
            start += 1
    return runs


def line_chunks(lines: list[str], counts: list[int]) -> list[tuple[int, int]]:
    """First and last line of the chunks, about three lines each, that have two or more lines with words.

    Lines without words neither decide where chunks end nor start or end one.
    """
    full = [k for k, n in enumerate(counts) if n]
    runs, start, before = [], 0, 0
    for at, k in enumerate(full):
        own = xxhash.xxh3_64_intdigest(lines[k].strip())
        if ((before * _TURN + own) * _TURN >> 40 & 0xFFFFFF) % _LINES == 0 or at == len(full) - 1:
            if at > start:
                runs.append((full[start], k))
            start = at + 1
        before = own
    return runs


def _body(lines: list[str], first: int, last: int) -> str:
    return "\n".join(lines[first: last + 1])


def _name(body: str) -> int:
    return xxhash.xxh3_64_intdigest(body) - 2**63


def _removed(lines: list[str], gone: list[dict] | None) -> set[int]:
    """The numbers of the lines that ``gone`` removes from this text."""
    return {k for x in gone or () if _name(_body(lines, x["line"], x["last"])) == x["name"] for k in range(x["cut"], x["last"] + 1)}


def _run_names(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chunks and the long runs of each text, with a hash of the text and the nearest line with words ``above`` each."""
    types = (pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
    for part in slices(batches):
        rows = []
        for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
            lines = text.split("\n")
            counts = [len(x.split()) for x in lines]
            full = [k for k, n in enumerate(counts) if n]
            above, own = dict(zip(full, [-1, *full])), _name(text)
            for chunk, runs in ((True, line_chunks(lines, counts)), (False, long_runs(counts))):
                rows += [(doc, own, chunk, _name(_body(lines, a, b)), a, b, above[a]) for a, b in runs]
        columns = zip(*rows) if rows else ([],) * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "own", "chunk", "name", "line", "last", "above"])


def _run_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The listed runs of each text: name, place, first line to remove, text, and whether it is the one that stays."""
    for part in slices(batches):
        rows = []
        for doc, text, listed in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "listed"))):
            lines = text.split("\n")
            for x in listed:
                body = _body(lines, x["line"], x["last"])
                if _name(body) == x["name"]:
                    rows.append((doc, x["line"], x["last"], x["name"], x["cut"], x["stays"], body))
        columns = zip(*rows) if rows else ([],) * 7
        types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.bool_(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "line", "last", "name", "cut", "stays", "body"])


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the lines of its removed runs and the empty lines that follow them."""
    for part in slices(batches):
        texts, removed = [], []
        for text, gone in zip(part.column("text").to_pylist(), part.column("gone").to_pylist()):
            kept = text
            if gone and text:
                lines = text.split("\n")
                out = _removed(lines, gone)
                for k, line in enumerate(lines):
                    if k - 1 in out and not line.strip():
                        out.add(k)
                kept = "\n".join(line for k, line in enumerate(lines) if k not in out)
            texts.append(kept)
            removed.append(len(text or "") - len(kept or ""))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())], ["doc_id", "text", "n_removed"])


def _repeats(runs: DataFrame) -> DataFrame:
    """The runs that have equal hashes elsewhere, with the first line to ``cut`` and whether the run ``stays``."""
    repeated = runs.groupBy("name", "chunk").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "line", "last")).alias("first"))
    # Stored, so that the join can split a name with very many places over several tasks.
    repeated = store(repeated.filter("n > 1").select("name", "chunk", "first"), "repeated")
    same = F.col("doc_id") == F.col("first.doc_id")
    stays = same & (F.col("line") == F.col("first.line"))
    # A repeat that overlaps the first place loses only the lines after it.
    cut = F.when(same & (F.col("line") <= F.col("first.last")), F.col("first.last") + 1).otherwise(F.col("line"))
    return runs.join(repeated, ["name", "chunk"]).select(*runs.columns, cut.alias("cut"), stays.alias("stays"))


def _left_by_chunks(repeats: DataFrame) -> DataFrame:
    """``repeats`` without the long runs that lose all their lines with chunks, and without those that stay for no other."""
    removed = F.col("chunk") & ~F.col("stays") & (F.col("cut") == F.col("line"))
    down = Window.partitionBy("doc_id", "own").orderBy("line", F.desc("chunk"))
    # Removed chunks with no other line with words between them make one stretch.
    so_far = F.max(F.when(removed, F.col("last"))).over(down.rowsBetween(Window.unboundedPreceding, -1))
    marked = repeats.withColumn("opens", removed & F.coalesce(F.col("above") > so_far, F.lit(True)))
    marked = marked.withColumn("stretch", F.count_if("opens").over(down.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    end = F.max(F.when(removed, F.col("last"))).over(Window.partitionBy("doc_id", "own", "stretch"))
    marked = marked.withColumn("done", ~F.col("chunk") & F.coalesce(F.col("last") <= end, F.lit(False)))
    marked = store(marked.filter("stays OR NOT done").select("doc_id", "name", "chunk", "line", "last", "cut", "stays"), "left")
    others = marked.filter("NOT stays")
    return others.unionByName(marked.filter("stays").join(others.select("name", "chunk").distinct(), ["name", "chunk"], "left_semi"))


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its ``text`` without repeated passages, and ``n_removed`` characters.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. A passage of whole lines with 50 words or
    more (between white space) that occurs several times, in one document or in many, stays only in the document with
    the smallest doc_id, there at its first place. So do chunks of two or more lines with fewer words, where they are
    cut alike. Where repeated passages overlap, each line removed still stands at an earlier place.
    Null texts stay null. Rows without a doc_id are returned unchanged and rule out no others; rows that repeat a
    doc_id are treated as one document and lose the same passages.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    runs = store(named.mapInArrow(_run_names, "doc_id long, own long, chunk boolean, name long, line int, last int, above int"), "runs")
    listed = _left_by_chunks(_repeats(runs)).groupBy("doc_id").agg(F.collect_set(F.struct("line", "last", "name", "cut", "stays")).alias("listed"))
    bodies = store(named.join(listed, "doc_id").mapInArrow(
        _run_texts, "doc_id long, line int, last int, name long, cut int, stays boolean, body string"), "bodies")
    models = store(bodies.filter("stays").groupBy("name").agg(F.min("body").alias("model")), "models")
    gone = bodies.filter("NOT stays").join(models, "name").filter("body = model").groupBy("doc_id").agg(
        F.collect_set(F.struct("line", "last", "name", "cut")).alias("gone"))
    return docs.join(gone, "doc_id", "left").mapInArrow(_without, "doc_id long, text string, n_removed long")
