"""A merge-on-read Parquet table that commits upserts in numbered steps."""

import json
from collections.abc import Callable, Iterable, Mapping
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkbi.storage import Location, ManagedFolder


class MergedTable:
    """A table that writes each step's changes as a new part and uses ``merge`` to reduce parts to one row per key.

    ``merge`` must be associative and commutative, like sum or max. A step is committed once its commit file
    exists, so an interrupted step leaves the previous state readable and replaying a step is idempotent.
    Every ``fan_in`` parts at one level are compacted into a single part at the next, so a small step rarely
    rewrites much of a large table. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        fan_in: int = 16,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._merge = merge
        self._fan_in = fan_in
        commit = Location(spark, f"{folder}/commits").last_child("*.json")
        # "parts" maps each part to its compaction level.
        self._state = (
            json.loads(commit.read_text())
            if commit
            else {"step": -1, "parts": {}, "notes": {}}
        )
        self._written: list[ManagedFolder] = []
        self._superseded: list[ManagedFolder] = []

    @property
    def step(self) -> int:
        """The last committed step, or -1 if nothing has been committed."""
        return self._state["step"]

    @property
    def notes(self) -> Mapping[str, Any]:
        """Metadata recorded by the committed steps, such as input offsets."""
        return self._state["notes"]

    def read(self) -> DataFrame:
        """Read the table as of the last committed step. Filters on the key are pushed down to the Parquet scan."""
        return self._read(self._state["parts"])

    def lacks(self, step: int) -> bool:
        """Return whether ``step`` is still uncommitted. Only the last committed step may be replayed."""
        if step < self.step:
            raise ValueError(
                f"{self._folder} is at step {self.step}, not {step}. Did its stream lose its checkpoint?"
            )
        return step > self.step

    def upsert(self, step: int, changes: DataFrame) -> None:
        """Upsert ``changes``, unless ``step`` is already committed."""
        if self.lacks(step):
            self._commit(step, self._write(self._merge(changes)), {})

    def upsert_each(
        self, changes: DataFrame, column: str, metadata: Mapping[str, Any]
    ) -> None:
        """Commit one step per ``column`` value listed in ``metadata``, in order, recording its metadata entry.

        The changes for all steps are written in one pass, so they must already have one row per value and key.
        """
        folder = self._write(changes, column)
        for index, (value, entry) in enumerate(metadata.items(), start=1):
            self._commit(
                self.step + 1,
                f"{folder}/{column}={value}",
                {value: entry},
                may_fold=index == len(metadata),
            )

    def _commit(
        self, step: int, part: str, metadata: Mapping[str, Any], may_fold: bool = True
    ) -> None:
        parts = {**self._state["parts"], part: 0}
        active_parts = self._folded(parts) if may_fold else parts
        state = {
            "step": step,
            "parts": active_parts,
            "notes": {**self.notes, **metadata},
        }
        Location(self._spark, f"{self._folder}/commits/{step:020d}.json").write_text(
            json.dumps(state)
        )
        self._state = state
        if active_parts != parts:
            self._retire()

    def _folded(self, parts: dict[str, int]) -> dict[str, int]:
        for level in count():
            candidates = [part for part in parts if parts[part] == level]
            if len(candidates) < self._fan_in:
                return parts
            parts = {
                part: part_level
                for part, part_level in parts.items()
                if part_level != level
            }
            parts[self._write(self._read(candidates))] = level + 1

    def _read(self, parts: Iterable[str]) -> DataFrame:
        paths = [f"{self._folder}/parts/{part}" for part in parts]
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        df = self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return self._merge(df) if len(paths) > 1 else df

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        folder = ManagedFolder(self._spark, f"{self._folder}/parts")
        df.write.parquet(folder.uri, partitionBy=partition_by)
        self._written.append(folder)
        return folder.name

    def _retire(self) -> None:
        """Delete superseded parts written by this run, delayed by one compaction so active readers can finish."""
        for folder in self._superseded:
            folder.remove()
        in_use = {part.partition("/")[0] for part in self._state["parts"]}
        self._superseded = [
            folder for folder in self._written if folder.name not in in_use
        ]
        self._written = [folder for folder in self._written if folder.name in in_use]
