"""Helpers for building small inputs and comparing results."""

import csv
import json
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import count, takewhile
from operator import itemgetter
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from sparkbi.statements import get_job_sql

TABLES = (
    "ads_extract",
    "bucket_objects",
    "config_files",
    "dashboard_tiles",
    "delivery_log",
    "expression_tiles",
    "file_lines",
    "report_catalog",
    "settlement_lines",
    "sheet_rows",
    "status_polls",
    "user_attributes",
    "view_measures",
    "warehouse_rows",
)

# Disable broadcasts so that small inputs exercise the code paths meant for large ones.
NO_BROADCASTS = {
    "spark.sparkbi.broadcastBytes": 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


class DataFolder:
    """A data directory initialized with empty tables that use the schemas in ``template_dir``."""

    def __init__(self, path: Path, template_dir: Path) -> None:
        self.path = path
        self.schemas = {
            name: pq.read_schema(template_dir / f"{name}.parquet") for name in TABLES
        }
        for name in TABLES:
            (path / f"{name}.parquet").mkdir(parents=True)
            self.add(name, [])

    def add(self, name: str, rows: Iterable[Mapping | tuple]) -> str:
        """Append rows to a table as a new Parquet file and return the data directory. Omitted columns are null."""
        schema = self.schemas[name]
        table_dir = self.path / f"{name}.parquet"
        records = [
            row if isinstance(row, Mapping) else dict(zip(schema.names, row))
            for row in rows
        ]
        final_path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(records, schema), table_dir / ".arriving")
        (table_dir / ".arriving").rename(final_path)
        return str(self.path)


class CallRecorder:
    """Records the requests that tasks pass to a sender, in call order."""

    def __init__(self, path: Path) -> None:
        self.path = path
        self._taken = 0
        path.touch()

    def around(
        self,
        sender: Callable,
        fail_when: Callable | None = None,
        error_response: str | None = None,
    ) -> Callable:
        """Wrap ``sender`` to record each request.

        Requests matching ``fail_when`` return ``error_response``, or raise ``ConnectionError`` if it is None.
        """
        path = str(self.path)

        def send(request):
            body = request["body"]
            if not isinstance(body, str):
                body, _ = body.read().decode(), body.seek(0)
            with open(path, "a") as log:
                log.write(json.dumps({**request, "body": body}, default=str) + "\n")
            if not (fail_when and fail_when(request)):
                return sender(request)
            if error_response is None:
                raise ConnectionError("no route")
            return error_response

        return send

    def take(self, *fields: str) -> list:
        """Return the given fields of the requests recorded since the last ``take``."""
        requests = [
            json.loads(line)
            for line in self.path.read_text().splitlines()[self._taken :]
        ]
        self._taken += len(requests)
        return list(map(itemgetter(*fields), requests))


@contextmanager
def spark_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_at_call(
    owner: object, method: str, number: int, after: bool = False
) -> Iterator[None]:
    """Inject a failure just before (or ``after``) the given call to a method and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the final plan of every query run in the block."""

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return list(
            spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(executions)
        )

    plans = []
    previous_ids = {execution.executionId() for execution in list_executions()[-1:]}
    yield plans
    new_executions = takewhile(
        lambda execution: execution.executionId() not in previous_ids,
        reversed(list_executions()),
    )
    plans += [
        re.split("== Initial Plan ==|\n\n", execution.physicalPlanDescription())[0]
        for execution in new_executions
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the tables in a data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, job, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the output of the job's SQL statement."""
    actual = result_df.toArrow()
    expected = run_sql(get_job_sql(job), data_dir)
    assert [(field.name, _type_name(field.type)) for field in actual.schema] == [
        (field.name, _type_name(field.type)) for field in expected.schema
    ]
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def read_stored_rows(output_dir: str | Path, name: str, *columns: str) -> list[tuple]:
    """The sorted rows of a stored table, such as ``_reports/manifest``."""
    table = pq.read_table(
        Path(output_dir, f"{name}.parquet"), columns=list(columns) or None
    )
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=repr)


def write_folder(folder: Path, files: Mapping[str, str]) -> str:
    """Write text files under ``folder`` and return its path."""
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def list_output_files(output_dir: str | Path) -> list[str]:
    """List the files under ``output_dir``, excluding reports, working directories and checksums."""
    names = (
        path.relative_to(output_dir)
        for path in Path(output_dir).rglob("*")
        if path.is_file()
    )
    return sorted(
        str(name)
        for name in names
        if not name.parts[0].startswith("_") and name.suffix != ".crc"
    )


def read_csv_records(path: str | Path) -> list[list[str]]:
    """Parse a CSV file with Python's ``csv`` module and return its records, including the header."""
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file, strict=True))


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    return str(data_type).removeprefix("large_").removesuffix("_view")


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    """Compare two values, with a tolerance for floats because their sums depend on the order of addition."""
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-9)
    return actual == expected
