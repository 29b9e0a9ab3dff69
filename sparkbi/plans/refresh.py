"""Generate dashboard refresh configs from the sheets that list each dashboard's table dependencies."""

import json
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.functions.dates import format_datetime_call
from sparkbi.functions.paths import path_segment, concat_path
from sparkbi.functions.text import is_non_empty, slug
from sparkbi.operators.joins import with_group_size
from sparkbi.readiness.polls import MAX_RETRIES, RETRY_DELAY_SECONDS
from sparkbi.registry import job
from sparkbi.sinks.files import write_files
from sparkbi.sinks.manifests import save_manifest
from sparkbi.sinks.tables import save_report
from sparkbi.sources.sheets import promote_header, read_sheets
from sparkbi.workspace import materialize, new_run_dir, run_concurrently

REFRESH_KEY = ("sheet_url", "target_name")

# Maps each column name to its header in a dependency sheet.
SHEET_HEADERS = {
    "target_name": "Name",
    "target_type": "Type",
    "target_project": "Project",
    "schema_name": "Schema",
    "dataset": "DataSet",
    "table_name": "Table Name",
    "schedule_interval": "schedule_interval",
}

# Maps each known schema to the suffix appended to the dataset name in a table URI.
DATASET_SUFFIXES = {"origins-prod": "_do", "core-prod": ""}

# YAML templates in the format that the refresh scheduler expects.
_SETTINGS_TEMPLATE = """\
name: %s

dagConfig:
  schedule_interval: %s

defaultArgs:
  start_date: %s
  retry_delay: %s
  retries: %s%s

preconditions:"""
_PRECONDITION_TEMPLATE = """\
  - type: dq-api-ws
    name: %s
    table_uri: %s"""
_STAGES_TEMPLATE = """
stages:
  - name: refresh_extract
    steps:
      - type: refresh_tableau
        name: %s
        checkStatus: true
        target:
          type: %s
          name: %s
          project: %s"""

# Characters that JSON leaves unescaped but YAML rejects or folds as line breaks.
_UNPRINTABLE_PATTERN = r"[\x7f-\x9f\x{2028}\x{2029}\x{fffe}\x{ffff}]"


def parse_dependencies(sheet_rows: DataFrame) -> DataFrame:
    """Return the sheet rows that name a refresh target, filling missing cells with empty strings."""
    records = promote_header(sheet_rows, SHEET_HEADERS)
    return records.where(is_non_empty(F.col("target_name"))).fillna(
        "", list(SHEET_HEADERS)
    )


def read_dependencies(
    spark: SparkSession, data_dir: str, sheets_dir: str | None = None
) -> DataFrame:
    """Read dependency rows from the CSV files in ``sheets_dir`` if given, otherwise from the ``sheet_rows`` table."""
    return parse_dependencies(read_sheets(spark, data_dir, sheets_dir))


def with_preconditions(
    dependencies: DataFrame, suffixes: Mapping[str, str] = DATASET_SUFFIXES
) -> DataFrame:
    """Add each row's ``precondition`` name and ``table_uri``. The URI is null if the schema is unknown."""
    suffix_by_schema = F.map_from_arrays(
        F.lit(list(suffixes)), F.lit(list(suffixes.values()))
    )
    suffix = F.try_element_at(suffix_by_schema, "schema_name")
    return dependencies.withColumns(
        {
            "precondition": F.concat("table_name", F.lit("_loaded")),
            "table_uri": F.concat(
                F.lit("{{params.datasets."),
                "dataset",
                suffix,
                F.lit("}}."),
                "table_name",
            ),
            "known_schema": suffix.isNotNull(),
        }
    )


def plan_refreshes(dependencies: DataFrame, run_date: date) -> DataFrame:
    """Return each refresh's settings, taken from its first row, and its ``preconditions`` in row order."""
    first_row = F.min(
        F.struct("row_no", "target_type", "target_project", "schedule_interval")
    )
    preconditions = F.sort_array(F.collect_list(F.struct("row_no", "precondition")))[
        "precondition"
    ]
    return (
        with_preconditions(dependencies)
        .groupBy(*REFRESH_KEY)
        .agg(
            first_row.alias("first"),
            preconditions.alias("preconditions"),
            F.count("*").alias("row_count"),
        )
        .withColumn("folder", _folder())
        .select(
            *REFRESH_KEY,
            "folder",
            F.format_string("TABLEAU_%s-refresh_extract", "folder").alias("dag_name"),
            F.format_string("refresh_%s_extract", "folder").alias("step_name"),
            "first.target_type",
            "first.target_project",
            F.format_string('"%s"', "first.schedule_interval").alias(
                "schedule_interval"
            ),
            "preconditions",
            format_datetime_call(F.lit(run_date - timedelta(days=1))).alias(
                "start_date"
            ),
            F.lit(MAX_RETRIES).alias("retries"),
            F.lit(f"timedelta(seconds={RETRY_DELAY_SECONDS})").alias("retry_delay"),
            "row_count",
        )
    )


def write_refresh_documents(
    dependencies: DataFrame,
    target: str,
    run_date: date,
    default_args: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``<sheet>/<folder>/config.yml`` for each refresh, and return those skipped due to folder collisions.

    Each precondition is written as a separate row, so no task has to hold a whole document in memory.
    ``default_args`` adds entries such as the owner and the notification channels to every document.
    """
    sheet_url = F.col("sheet_url")
    sheet_folder = F.concat_ws(
        "-", path_segment(sheet_url, 6), F.substring(F.sha2(sheet_url, 256), 1, 16)
    )
    path = concat_path(sheet_folder, "/", _folder(), "/config.yml").alias("path")
    refreshes = (
        plan_refreshes(dependencies, run_date).drop("preconditions").select("*", path)
    )
    refreshes = materialize(with_group_size(refreshes, ["path"], "name_count"))
    settings_and_stages = refreshes.select(
        "path",
        F.stack(
            F.lit(2),
            F.lit(0),
            _render_settings(default_args or {}),
            F.lit(2),
            _render_stages(),
        ).alias("section", "line"),
    )
    preconditions = with_preconditions(dependencies).select(
        path,
        F.lit(1).alias("section"),
        "row_no",
        _render_yaml(_PRECONDITION_TEMPLATE, "precondition", "table_uri").alias("line"),
    )
    write_results = write_files(
        settings_and_stages.unionByName(preconditions, allowMissingColumns=True),
        refreshes.where("name_count = 1").selectExpr(
            "path", "string(NULL) AS header", "row_count + 2 AS row_count"
        ),
        target,
        order_by=["section", "row_no"],
        is_csv=False,
    )
    collisions = refreshes.where("name_count > 1").select(*REFRESH_KEY, "folder")
    return run_concurrently(
        lambda: save_report(collisions, target, "shared_folders"),
        lambda: save_manifest(write_results, target, "documents"),
    )[0]


def find_slug_collisions(dependencies: DataFrame) -> DataFrame:
    """Return the slugs shared by multiple target names within a sheet."""
    return (
        dependencies.groupBy(*REFRESH_KEY)
        .count()
        .groupBy("sheet_url", slug(F.col("target_name")).alias("slug"))
        .agg(
            F.sort_array(F.collect_list("target_name")).alias("target_names"),
            F.sum("count").alias("row_count"),
        )
        .where(F.size("target_names") > 1)
    )


def _folder() -> Column:
    return F.concat(F.lit("tableau_"), slug(F.col("target_name")))


def _render_settings(default_args: Mapping[str, str]) -> Column:
    extra_args = "".join(
        f"\n  {key}: {json.dumps(value, ensure_ascii=False)}"
        for key, value in default_args.items()
    )
    scalars = map(_to_yaml_scalar, ["dag_name", "schedule_interval"])
    return F.format_string(
        _SETTINGS_TEMPLATE,
        *scalars,
        "start_date",
        "retry_delay",
        "retries",
        F.lit(extra_args),
    )


def _render_stages() -> Column:
    return _render_yaml(
        _STAGES_TEMPLATE, "step_name", "target_type", "target_name", "target_project"
    )


def _render_yaml(template: str, *columns: str) -> Column:
    return F.format_string(template, *map(_to_yaml_scalar, columns))


def _to_yaml_scalar(column: str) -> Column:
    """Format a string column as a double-quoted YAML scalar, or ``null`` for null values."""
    scalar = f"btrim(to_json(array({column})), '[]')"
    escaped_char = rf"if(letter RLIKE r'{_UNPRINTABLE_PATTERN}', format_string(r'\u%04x', ascii(letter)), letter)"
    escaped_scalar = (
        f"array_join(transform(split({scalar}, ''), letter -> {escaped_char}), '')"
    )
    return F.expr(
        f"if({column} RLIKE r'{_UNPRINTABLE_PATTERN}', {escaped_scalar}, {scalar})"
    )


@job
def sheet_records(
    spark: SparkSession, data_dir: str, sheets_dir: str | None = None
) -> DataFrame:
    """Parse raw sheet ranges into records with named columns, regardless of each sheet's column order."""
    records = promote_header(read_sheets(spark, data_dir, sheets_dir), SHEET_HEADERS)
    return records.select(
        "sheet_url",
        "row_no",
        path_segment(F.col("sheet_url"), 6).alias("sheet_id"),
        *SHEET_HEADERS,
    )


@job
def refresh_precondition_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the precondition name and templated table URI for each dependency row."""
    return with_preconditions(read_dependencies(spark, data_dir)).select(
        "sheet_url",
        "row_no",
        "target_name",
        "precondition",
        "table_uri",
        "known_schema",
    )


@job
def refresh_config_documents(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: str = "2022-09-19",
    default_args: Mapping[str, str] | None = None,
    sheets_dir: str | None = None,
) -> DataFrame:
    """Write one YAML refresh config per dashboard in the dependency sheets, and return their settings."""
    dependencies = read_dependencies(spark, data_dir, sheets_dir)
    parsed_date = date.fromisoformat(run_date)
    write_refresh_documents(
        dependencies,
        target or new_run_dir(spark, "refresh_config_documents"),
        parsed_date,
        default_args,
    )
    return plan_refreshes(dependencies, parsed_date).drop("row_count")


@job
def refresh_slug_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dashboard names whose refresh configs would be written to the same folder."""
    return find_slug_collisions(read_dependencies(spark, data_dir))
