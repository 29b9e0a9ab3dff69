"""Run all configured jobs for one run date, using a ledger to resume interrupted runs."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sparkbi.catalog.lookups import resolve_dashboards
from sparkbi.dashboards.filters import render_requests
from sparkbi.dashboards.tiles import export_tiles, plan_tile_files
from sparkbi.delivery.bulk import upload_splits
from sparkbi.delivery.rows import upsert_rows
from sparkbi.delivery.senders import Sender, stand_in_csv_import, stand_in_track
from sparkbi.functions.json_text import json_literal
from sparkbi.mail.outbox import get_mail_jobs, store_attachments
from sparkbi.plans.configs import (
    CSV_FORMATS,
    DELIVERY_KINDS,
    PDF_FORMATS,
    read_configs,
    validate_configs,
)
from sparkbi.plans.ledger import Ledger, job_id, summarize_outcomes
from sparkbi.readiness.gates import check_delivery_readiness
from sparkbi.readiness.polls import TableName
from sparkbi.registry import job
from sparkbi.sinks.tables import save_report, save_table
from sparkbi.sources.folders import list_objects
from sparkbi.sources.tables import read_table
from sparkbi.sources.warehouse import TableNotFound, read_source
from sparkbi.views.workbooks import export_workbooks, view_render_requests
from sparkbi.workspace import materialize, new_run_dir, run_concurrently

logger = logging.getLogger(__name__)

_DELIVERY_HANDLERS = {"row_upsert": upsert_rows, "bulk_upload": upload_splits}
_STUB_SENDERS: Mapping[str, Sender] = {
    "row_upsert": stand_in_track,
    "bulk_upload": stand_in_csv_import,
}
_RESULTS_SCHEMA = "array<struct<job_id: string, problem: string, done_count: bigint, failed_count: bigint, detail: string>>"

# Deliveries persist their own outcomes, so an interruption between ledger writes causes no duplicate requests.
_DELIVERIES_PER_ENTRY = 64

# Candidate key columns that uniquely identify and order a table's rows.
KEY_COLUMNS = ("record_id", "row_id")


def stand_in_for(config: Row) -> Sender:
    """Return the dry-run stub sender for a delivery job."""
    return _STUB_SENDERS[config.job_kind]


@dataclass(frozen=True)
class JobRunner:
    """Runs jobs against the tables in ``data_dir``. Report jobs of the same kind share one pass over their data.

    ``target`` holds the ledger, outcomes and manifests for one run date. Reports go to ``<storage>/<bucket>/``.
    """

    spark: SparkSession
    data_dir: str
    target: str
    storage: str
    sender_for: Callable[[Row], Sender] = stand_in_for
    keys: Sequence[str] = KEY_COLUMNS

    def run(self, configs: DataFrame) -> DataFrame:
        """Run every valid job that hasn't yet succeeded in this target, and return the status of all jobs."""
        configs = materialize(
            validate_configs(_accept_text_filters(configs)).withColumn(
                "job_id", job_id()
            )
        )
        valid = configs.where("status = 'ok'")
        runners = {"dashboard": self._run_dashboards, "workbook": self._run_workbooks}
        runners |= dict.fromkeys(DELIVERY_KINDS, self._run_deliveries)
        ledgers = run_concurrently(
            *(
                partial(self._run_kind, valid, kind, runner)
                for kind, runner in runners.items()
            )
        )
        jobs = configs.join(
            reduce(DataFrame.unionByName, map(Ledger.entries, ledgers)),
            "job_id",
            "left",
        )
        files = reduce(DataFrame.unionByName, map(Ledger.files, ledgers))
        attachments = self._plan_mail(
            materialize(jobs.where("outcome IN ('succeeded', 'partial')")), files
        )
        attachment_counts = attachments.groupBy("file_path").agg(
            F.count("*").alias("attachment_count")
        )
        summary = jobs.join(attachment_counts, "file_path", "left").selectExpr(
            "file_path",
            "job_kind",
            "dag_id",
            "coalesce(outcome, 'rejected') AS outcome",
            "if(outcome IS NULL, coalesce(nullif(status, 'ok'), 'unknown_kind'), detail) AS detail",
            "done_count",
            "failed_count",
            "attachment_count",
        )
        return save_report(summary.fillna(0), self.target, "job_outcomes")

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _run_kind(
        self, configs: DataFrame, kind: str, runner: Callable[[DataFrame, Ledger], None]
    ) -> Ledger:
        ledger = Ledger(self.spark, f"{self.target}/ledger/{kind}")
        jobs = ledger.unfinished(configs.where(F.col("job_kind") == kind))
        if not jobs.isEmpty():
            with _isolate_failures(jobs, ledger):
                runner(jobs, ledger)
        return ledger

    def _run_dashboards(self, jobs: DataFrame, ledger: Ledger) -> None:
        csv_requested, pdf_requested = (
            F.col("files_format").isin(*formats)
            for formats in (CSV_FORMATS, PDF_FORMATS)
        )
        validation_error = (
            F.when(
                ~F.coalesce(csv_requested | pdf_requested, F.lit(False)),
                "unknown_format",
            )
            .when(F.col("dashboard_id").isNull(), "dashboard_not_found")
            .when(csv_requested & F.col("csv_filter").isNull(), "unreadable_csv_filter")
            .when(pdf_requested & F.col("pdf_filter").isNull(), "unreadable_pdf_filter")
        )
        jobs = resolve_dashboards(jobs, self._table("report_catalog")).withColumn(
            "problem", validation_error
        )
        queries = materialize(
            plan_tile_files(
                jobs.where("problem IS NULL"), self._table("dashboard_tiles")
            )
        )
        _, files = export_tiles(queries, self._table("settlement_lines"), self.storage)
        failure_reason = F.when(
            ~F.col("status").isin("written", "shared"), F.col("status")
        )
        results = jobs.join(
            summarize_outcomes(queries.groupBy("file_path"), failure_reason),
            "file_path",
            "left",
        )
        ledger.record(
            results, files=files.join(jobs.select("file_path", "job_id"), "file_path")
        )

    def _run_workbooks(self, jobs: DataFrame, ledger: Ledger) -> None:
        views = export_workbooks(
            jobs,
            self._table("report_catalog"),
            self._table("view_measures"),
            self.storage,
        )
        failure_reason = (
            F.when(F.col("withheld"), "name_clash")
            .when(F.col("row_count").isNull(), F.col("status"))
            .when(F.col("path").isNull(), "no_folder")
        )
        results = jobs.join(
            summarize_outcomes(views.groupBy("file_path"), failure_reason),
            "file_path",
            "left",
        )
        files = views.withColumn("path", F.col("location")).join(
            jobs.select("file_path", "job_id"), "file_path"
        )
        ledger.record(
            results.withColumn(
                "problem", F.when(F.col("views").isNull(), "unreadable_views")
            ),
            files=files,
        )

    def _run_deliveries(self, jobs: DataFrame, ledger: Ledger) -> None:
        readiness = check_delivery_readiness(jobs, self._table("status_polls"))
        checked_jobs = materialize(
            jobs.join(readiness, "file_path", "left").fillna(
                {"ready": False, "message": "no_source_table"}
            )
        )
        ledger.record_stopped(
            checked_jobs.where("NOT ready"), F.col("message"), "waiting"
        )
        # Each delivery has its own source table and destination service, so a thread pool runs a few at a time.
        for configs in batched(
            checked_jobs.where("ready").toLocalIterator(), _DELIVERIES_PER_ENTRY
        ):
            results = run_concurrently(
                *(partial(self._deliver, config) for config in configs)
            )
            ledger.record(
                self.spark.range(0, 1, 1, 1).select(
                    F.inline(json_literal(results, _RESULTS_SCHEMA))
                )
            )

    def _deliver(self, config: Row) -> dict:
        folder = f"{self.target}/deliveries/{config.job_id}"
        handler = _DELIVERY_HANDLERS[config.job_kind]
        try:
            table = read_source(
                self.spark,
                self.data_dir,
                TableName(config.project, config.dataset, config.table_name),
            )
            key = next((name for name in self.keys if name in table.columns), None)
            outcomes = handler(
                table, folder, self.sender_for(config), config.splits, key
            )
            result = (
                summarize_outcomes(outcomes.groupBy(), F.when(~F.col("ok"), "refused"))
                .first()
                .asDict()
            )
        except TableNotFound:
            result = {"problem": "table_not_found"}
        except Exception as error:
            logger.exception("The delivery %s failed", config.dag_id)
            result = {"problem": _summarize_error(error)}
        return {"job_id": config.job_id, **result}

    def _plan_mail(self, jobs: DataFrame, files: DataFrame) -> DataFrame:
        """Save PDF render requests and list email attachments: this run date's CSVs and other stored non-CSV files."""
        catalog = self._table("report_catalog")
        mail_jobs = get_mail_jobs(jobs)
        output_files = files.join(jobs, "job_id", "semi").selectExpr(
            "split(path, '/', 2)[0] AS bucket_name",
            "split(path, '/', 2)[1] AS object_name",
            "size_bytes",
            "stored_as",
        )
        storage_objects = list_objects(self.spark, self.storage)
        non_csv_objects = (
            self._table("bucket_objects")
            .join(storage_objects, ["bucket_name", "object_name"], "anti")
            .unionByName(storage_objects)
            .where("NOT endswith(object_name, '.csv')")
            .selectExpr(
                "bucket_name",
                "object_name",
                "size_bytes",
                "concat(bucket_name, '/', object_name)",
            )
        )
        attachments, *_ = run_concurrently(
            lambda: store_attachments(
                mail_jobs,
                output_files.dropDuplicates(["stored_as"]).union(non_csv_objects),
                self.target,
            ),
            lambda: save_table(
                render_requests(resolve_dashboards(jobs, catalog)),
                self.target,
                "render_requests",
            ),
            lambda: save_table(
                view_render_requests(jobs, catalog), self.target, "view_render_requests"
            ),
        )
        return attachments


def _accept_text_filters(configs: DataFrame) -> DataFrame:
    """Treat string-encoded filters as objects if they were parsed successfully."""
    return configs.withColumns(
        {
            f"{name}_form": F.when(F.col(name).isNotNull(), "object")
            for name in ("csv_filter", "pdf_filter")
        }
    )


@contextmanager
def _isolate_failures(jobs: DataFrame, ledger: Ledger) -> Iterator[None]:
    """Catch and log any exception, marking the unfinished ``jobs`` as failed without affecting other jobs."""
    try:
        yield
    except Exception as error:
        logger.exception("A job failed")
        ledger.record_stopped(ledger.unfinished(jobs), _summarize_error(error))


def _summarize_error(error: Exception) -> str:
    return str(error).strip().partition("\n")[0] or type(error).__name__


@job
def run_configured_jobs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    config_dir: str | None = None,
    sender_for: Callable[[Row], Sender] = stand_in_for,
    run_date: str | None = None,
    storage_dir: str | None = None,
    keys: Sequence[str] = KEY_COLUMNS,
) -> DataFrame:
    """Run the configured jobs of all four kinds, and return each job's outcome.

    The outcome is ``succeeded``, ``partial``, ``failed``, ``waiting`` (source table not ready) or ``rejected``
    (invalid config). Each ``run_date`` (default: today in UTC) has its own ledger in ``<target>/<run_date>/``, so a
    rerun for the same date retries only the jobs that haven't succeeded, while a new date runs them all again.

    Reports are written under ``storage_dir`` (default: ``<target>/storage``). ``sender_for`` maps a delivery's config
    to its sender. Delivered rows are ordered by the first of ``keys`` found in the table, or else by their values.
    """
    target = target or new_run_dir(spark, "run_configured_jobs")
    resolved_date = (
        date.fromisoformat(run_date) if run_date else datetime.now(UTC).date()
    )
    runner = JobRunner(
        spark,
        data_dir,
        f"{target}/{resolved_date}",
        storage_dir or f"{target}/storage",
        sender_for,
        keys,
    )
    return runner.run(read_configs(spark, data_dir, config_dir))
