"""Dispatch requests to a sender and persist a log of their outcomes.

Delivery is at-least-once: a lost task is retried and repeats its calls, which is safe for idempotent upserts.
Calls are made only while writing the log, so reading a job's result never sends requests.
"""

import time
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from sparkbi.delivery.answers import (
    ACCEPTED_STATUS,
    IMPORT,
    extract_response_status,
    is_accepted,
    is_complete,
)
from sparkbi.delivery.senders import Sender
from sparkbi.functions.names import quoted
from sparkbi.settings import REQUESTS_PER_WAVE, get_shuffle_partitions
from sparkbi.storage import Location
from sparkbi.workspace import (
    SMALL_ROW_GROUPS,
    materialize_with_metrics,
    materialize_partitioned,
)

_CALL_SCHEMA = pa.schema(
    {
        "answer": pa.string(),
        "error": pa.string(),
        "sent_at": pa.timestamp("us"),
        "latency_ms": pa.int32(),
    }
)

# Commit each task's outcomes as soon as it finishes, so an interrupted run keeps its progress.
_COMMIT_PER_TASK = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class SenderError(RuntimeError):
    """Raised when a sender fails and ``stop_on_error`` is set. Outcomes up to the failure are persisted."""


@dataclass(frozen=True)
class Lanes:
    """Partitioning of requests across ``count`` parallel tasks, defined by the SQL expression ``lane``.

    The SQL expression ``position`` orders requests within a partition, and is in the range ``[0, longest)``.
    """

    count: int
    lane: str
    position: str
    longest: int

    @classmethod
    def by_hash(cls, key: Sequence[str], count: int, num_requests: int) -> "Lanes":
        """Hash-partition requests into ``count`` roughly equal partitions, for when order doesn't matter."""
        columns = ", ".join(map(quoted, key))
        partition_size = max(-(-num_requests // count), 1)
        return cls(
            count,
            f"pmod(hash({columns}), {count})",
            f"pmod(xxhash64({columns}), {partition_size})",
            partition_size,
        )


@dataclass(frozen=True)
class Delivery:
    """Sends requests, identified by the ``key`` columns, to one ``service`` and logs their outcomes in ``folder``.

    An outcome holds the request's columns, the response (``answer``) or the sender's ``error``, ``sent_at``,
    ``latency_ms``, and the derived ``api_status`` and ``ok``. A bulk import is ``ok`` only if the record count
    reported by the service, if any, matches the request's ``record_count``.
    """

    service: str
    sender: Sender
    folder: str
    key: Sequence[str]
    stop_on_error: bool = False

    def run(self, requests: DataFrame, resend_refused: bool = True) -> DataFrame:
        """Send requests in parallel, skipping those completed by earlier runs, and return one outcome per request.

        Requests are sent in no particular order, and outcomes are persisted incrementally in batches.
        """
        is_restart = self._has_log(requests)
        pending, metrics = materialize_with_metrics(
            self.unsent(requests, resend_refused), count=F.count("*")
        )
        # Use a fixed task count, because runtime depends on the number of calls rather than on data size.
        num_tasks = get_shuffle_partitions(requests.sparkSession)
        self.send_in_lanes(
            pending, Lanes.by_hash(self.key, num_tasks, metrics["count"])
        )
        return self.outcomes(requests) if is_restart else self.history(requests)

    def run_in_lanes(self, requests: DataFrame, partitioning: Lanes) -> DataFrame:
        """Like :meth:`run`, but preserve request order within each partition."""
        is_restart = self._has_log(requests)
        self.send_in_lanes(self.unsent(requests), partitioning)
        return self.outcomes(requests) if is_restart else self.history(requests)

    def send_in_lanes(self, requests: DataFrame, partitioning: Lanes) -> None:
        """Send all requests in sequential batches, each containing the next chunk of every partition.

        Outcomes are committed per chunk, so an interruption or a lost task repeats at most one chunk per partition.
        With ``stop_on_error``, no further batch starts after a sender error.
        """
        chunk_size = REQUESTS_PER_WAVE.of(requests.sparkSession)
        batches = [requests]
        if partitioning.longest > chunk_size:
            staged = materialize_partitioned(
                requests.withColumn(
                    "_wave", F.expr(f"({partitioning.position}) div {chunk_size}")
                ),
                "_wave",
            )
            batch_ids = (
                staged.select("_wave").distinct().orderBy("_wave").toLocalIterator()
            )
            batches = (
                staged.where(F.col("_wave") == batch_id).drop("_wave")
                for (batch_id,) in batch_ids
            )
        for batch in batches:
            repartitioned = batch.repartitionById(
                partitioning.count, F.expr(partitioning.lane)
            )
            self.send(repartitioned.sortWithinPartitions(F.expr(partitioning.position)))

    def history(self, requests: DataFrame) -> DataFrame:
        """Return all logged outcomes, using ``requests`` only to derive the schema."""
        if self._has_log(requests):
            return self._read(requests, self.folder)
        return self._calls(requests.limit(0)).limit(0)

    def unsent(self, requests: DataFrame, resend_refused: bool = True) -> DataFrame:
        """Return requests not yet accepted or, if ``resend_refused`` is false, only those with no logged outcome."""
        if not self._has_log(requests):
            return requests
        history = self.history(requests)
        completed = history.where("ok") if resend_refused else history
        return requests.join(completed, list(self.key), "anti")

    def send(self, requests: DataFrame) -> None:
        """Send all requests, in order within each partition, and persist the outcomes."""
        output_dir = f"{self.folder}/{uuid4().hex}"
        observation = Observation()
        calls = self._calls(requests).observe(
            observation, F.min("error").alias("error")
        )
        calls.write.options(**SMALL_ROW_GROUPS, **_COMMIT_PER_TASK).parquet(output_dir)
        if self.stop_on_error and observation.get["error"]:
            raise SenderError(observation.get["error"])

    def outcomes(self, requests: DataFrame) -> DataFrame:
        """Return each sent request's latest successful outcome, or its latest outcome if none succeeded."""
        history = self.history(requests)
        best_outcome = F.max_by(
            F.struct(*history.columns), F.struct("ok", "sent_at")
        ).alias("_best")
        return (
            history.groupBy(*self.key)
            .agg(best_outcome)
            .join(requests, list(self.key), "semi")
            .select("_best.*")
        )

    def _has_log(self, requests: DataFrame) -> bool:
        return Location(requests.sparkSession, self.folder).exists()

    def _calls(self, requests: DataFrame) -> DataFrame:
        send_partition = partial(
            _call_sender, sender=self.sender, stop_on_error=self.stop_on_error
        )
        calls = requests.mapInArrow(send_partition, self._call_schema(requests))
        return calls.withColumn("service", F.lit(self.service)).withColumns(
            self._verdicts
        )

    @cached_property
    def _verdicts(self) -> dict[str, Column]:
        response = F.col("answer")
        status = (
            extract_response_status(response)
            if self.service in ACCEPTED_STATUS
            else F.lit(None).cast("bigint")
        )
        is_success = is_accepted(F.col("service"), response)
        if self.service == IMPORT:
            is_success &= is_complete(response, F.col("record_count"))
        return {"api_status": status, "ok": is_success}

    def _call_schema(self, requests: DataFrame) -> StructType:
        return StructType(
            [
                *requests.schema,
                *from_arrow_schema(_CALL_SCHEMA, prefer_timestamp_ntz=True),
            ]
        )

    def _read(self, requests: DataFrame, folder: str) -> DataFrame:
        schema = (
            self._call_schema(requests)
            .add("service", "string")
            .add("api_status", "long")
            .add("ok", "boolean")
        )
        return requests.sparkSession.read.schema(schema).parquet(
            folder, recursiveFileLookup=True
        )


def _call_sender(
    batches: Iterable[pa.RecordBatch], sender: Sender, stop_on_error: bool
) -> Iterator[pa.RecordBatch]:
    stopped = False
    for batch in batches:
        calls = []
        for request in [] if stopped else batch.to_pylist():
            response = error = None
            start_ns = time.time_ns()
            try:
                response = sender(request)
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
            latency_ms = (time.time_ns() - start_ns) // 1_000_000
            calls.append(
                {
                    "answer": response,
                    "error": error,
                    "sent_at": start_ns // 1000,
                    "latency_ms": latency_ms,
                }
            )
            if error and stop_on_error:
                stopped = True
                break
        sent = batch.slice(0, len(calls))
        outcomes = pa.RecordBatch.from_pylist(calls, _CALL_SCHEMA)
        yield pa.record_batch(
            [*sent.columns, *outcomes.columns],
            names=[*sent.schema.names, *outcomes.schema.names],
        )
