"""Keyed tables kept as appended changes, merged when read.

Each micro-batch writes only its own rows, merged among themselves, to a folder of its own, so a batch costs what its
size costs, however large the table has grown. Readers merge the stored changes. Once the changes outweigh the merged
base, ``compact`` writes a new base, so a row is rewritten only each time the table has about doubled.

Replay safety: a folder counts once its write has finished, and an epoch that has such a folder, or is part of the base,
is not stored again. Nothing stored is ever changed or deleted, so readers never see a table half written; folders that
the latest base covers can be removed when no reader needs them any more.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class ChangeTable:
    """A Parquet table of changes. ``merge`` maps rows to what they amount to, and may be applied again to its own results."""

    def __init__(self, root: str, merge: Callable[[DataFrame], DataFrame]):
        self.root = root
        self.merge = merge

    def _finished(self, spark: SparkSession, kind: str) -> dict[int, str]:
        """The folders of one kind whose write has finished, by epoch."""
        parent, fs = _fs(spark, os.path.join(self.root, kind))
        if not fs.exists(parent):
            return {}
        found = {}
        for status in fs.listStatus(parent):
            name = status.getPath().getName()
            path = os.path.join(self.root, kind, name)
            if fs.exists(_fs(spark, os.path.join(path, "_SUCCESS"))[0]):
                found.setdefault(int(name.split("-")[0]), path)
        return found

    def _current(self, spark: SparkSession) -> tuple[int, list[str], list[str]]:
        """The last epoch stored, the folder of the latest base, if any, and those of the changes since."""
        bases, changes = self._finished(spark, "base"), self._finished(spark, "changes")
        upto = max(bases, default=-1)
        return max([upto, *changes]), [bases[upto]] if bases else [], [path for epoch, path in sorted(changes.items()) if epoch > upto]

    def _write(self, rows: DataFrame, kind: str, epoch: int) -> None:
        rows.write.parquet(os.path.join(self.root, kind, f"{epoch}-{uuid.uuid4().hex}"))

    def append(self, batch: DataFrame, epoch: int) -> None:
        """Store the changes of one epoch; an epoch stored before is left as it is."""
        if epoch > self._current(batch.sparkSession)[0]:
            self._write(self.merge(batch), "changes", epoch)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The merged table, or None if nothing has been stored."""
        _, base, changes = self._current(spark)
        parts = [spark.read.parquet(*paths) for paths in (base, changes) if paths]
        if not parts:
            return None
        return self.merge(parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0])

    def compact(self, spark: SparkSession) -> bool:
        """Write a new base if the changes since the last one take up as much space as it does; tells whether it did."""
        last, base, changes = self._current(spark)
        size = lambda paths: sum(fs.getContentSummary(p).getLength() for p, fs in (_fs(spark, path) for path in paths))
        if len(changes) < 2 or size(changes) < size(base):
            return False
        self._write(self.read(spark), "base", last)
        return True
