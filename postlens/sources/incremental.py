"""An incremental Parquet table written in numbered batches with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from postlens.sources.files import exists, list_names, join_path
from postlens.sources.tables import get_overwrite_writer


class _Part(NamedTuple):
    first: int
    last: int
    path: str


@dataclass(frozen=True)
class IncrementalTable:
    """Appends or upserts batches under ``folder``. Write cost scales with batch size rather than table size.

    Each batch is a subfolder that becomes visible only once Spark writes its ``_SUCCESS`` marker, so an interrupted
    write leaves the previous version readable and can be retried. ``merge`` reduces rows to one per key and must accept
    its own output; without it the table is append-only. ``merge`` is also applied on read.

    Compaction is tiered: once ``fan_in`` parts cover a similar number of batches, the newest is written together with
    the others as a single part. The number of parts per read and the number of rewrites per row therefore both grow
    logarithmically with the batch count. Superseded folders are no longer read, and their cleanup is left to the
    storage retention policy.
    """

    spark: SparkSession
    folder: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    fan_in: int = 8

    def add(self, df: DataFrame, batch_no: int) -> None:
        """Commit ``df`` as batch ``batch_no``, unless it or a later batch is committed. Works with ``foreachBatch``."""
        live_parts = self._live_parts()
        if live_parts and batch_no <= live_parts[0].last:
            return
        first_batch, n_compacted = batch_no, 0
        while (
            len(candidates := live_parts[n_compacted : n_compacted + self.fan_in - 1])
            == self.fan_in - 1
            > 0
        ):
            if self._level(candidates[-1].first, candidates[-1].last) > self._level(
                first_batch, batch_no
            ):
                break
            first_batch, n_compacted = candidates[-1].first, n_compacted + len(
                candidates
            )
        if n_compacted:
            df = df.unionByName(
                df.sparkSession.read.parquet(
                    *(part.path for part in live_parts[:n_compacted])
                )
            )
        suffix = (
            "changes"
            if not n_compacted
            else f"since-{first_batch:012d}" if first_batch else "snapshot"
        )
        path = join_path(self.folder, f"{batch_no:012d}-{suffix}")
        get_overwrite_writer(self.merge(df) if self.merge else df, path).parquet(path)

    def next_batch_no(self) -> int:
        """Return the batch number after the last committed one, for writers that do not track their own."""
        return max((part.last + 1 for part in self._live_parts()), default=0)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        parts = self._live_parts()
        if not parts:
            raise FileNotFoundError(f"No committed batch in {self.folder}")
        df = self.spark.read.parquet(*(part.path for part in parts))
        return self.merge(df) if self.merge and len(parts) > 1 else df

    def _level(self, first_batch: int, last_batch: int) -> int:
        return next(
            level
            for level in count()
            if self.fan_in**level > last_batch - first_batch + 1
        )

    def _live_parts(self) -> list[_Part]:
        """Return the committed parts not superseded by compaction, newest first."""
        parts = []
        for name in reversed(list_names(self.spark, self.folder)):
            last, *_, suffix = name.split("-")
            part = _Part(
                int({"changes": last, "snapshot": 0}.get(suffix, suffix)),
                int(last),
                join_path(self.folder, name),
            )
            if (not parts or part.last < parts[-1].first) and exists(
                self.spark, join_path(part.path, "_SUCCESS")
            ):
                parts.append(part)
        return parts
