"""An append-only log of workflow stage start and completion events, stored alongside the stage outputs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from postlens.sources import files


@dataclass(frozen=True)
class JournalEntry:
    """A start or completion event for a ``stage`` in a given ``attempt``. ``fingerprint`` identifies the settings used."""

    attempt: int
    stage: str
    finished: bool
    fingerprint: str


class Journal:
    """A workflow journal stored in ``folder``. Opening it starts a new attempt; only one attempt may write at a time."""

    def __init__(self, spark: SparkSession, folder: str, stages: Sequence[str]) -> None:
        self.spark = spark
        self.folder = folder
        self.stages = stages
        paths = (
            files.join_path(folder, name)
            for name in files.list_names(spark, folder, "*.json")
        )
        self.entries = [JournalEntry(**files.read_json(spark, path)) for path in paths]
        self.attempt = 1 + max((entry.attempt for entry in self.entries), default=0)

    def completion(self, stage: str) -> JournalEntry | None:
        """Return the completion entry for ``stage``, if any, unless it or an upstream stage has been started since."""
        relevant_stages = self.stages[: self.stages.index(stage) + 1]
        latest_entry = next(
            (
                entry
                for entry in reversed(self.entries)
                if entry.stage in relevant_stages
            ),
            None,
        )
        return (
            latest_entry
            if latest_entry and latest_entry.stage == stage and latest_entry.finished
            else None
        )

    @contextmanager
    def running(self, stage: str, fingerprint: str) -> Iterator[None]:
        """Record the start of ``stage``, and record its completion only if the block succeeds."""
        self._append(JournalEntry(self.attempt, stage, False, fingerprint))
        yield
        self._append(JournalEntry(self.attempt, stage, True, fingerprint))

    def _append(self, entry: JournalEntry) -> None:
        path = files.join_path(self.folder, f"{len(self.entries):06d}.json")
        files.write_json(self.spark, f"{path}.draft", asdict(entry))
        files.rename(self.spark, f"{path}.draft", path)
        self.entries.append(entry)
