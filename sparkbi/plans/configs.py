"""Parse JSON job configs into a typed DataFrame and validate them."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.functions.filter_maps import parse_filter_map
from sparkbi.functions.json_text import (
    as_json_array,
    as_json_integer,
    json_string,
    parse_json,
)
from sparkbi.operators.joins import with_group_size
from sparkbi.registry import job
from sparkbi.sinks.tables import save_report, save_table
from sparkbi.sources.folders import read_config_files
from sparkbi.sources.tables import read_table
from sparkbi.workspace import new_run_dir, run_concurrently

REPORT_KINDS = ("dashboard", "workbook")
DELIVERY_KINDS = ("row_upsert", "bulk_upload")

# Format values that enable each output file type in a report job.
CSV_FORMATS = ("CSV", "PDF_and_CSV")
PDF_FORMATS = ("PDF", "PDF_and_CSV")

# Required config keys for each job kind.
_SCHEDULE_KEYS = ("dagId", "scheduleInterval")
_MAIL_KEYS = ("bucketName", "bucketFolder", "emails", "emailSubject")
_SOURCE_KEYS = ("project", "dataset", "table", "splits")
KEYS_BY_KIND = {
    "dashboard": (
        *_SCHEDULE_KEYS,
        "lookerName",
        "csvFilter",
        "pdfFilter",
        "filesFormat",
        *_MAIL_KEYS,
    ),
    "workbook": (*_SCHEDULE_KEYS, "workbookName", "viewNames", *_MAIL_KEYS),
    "bulk_upload": (*_SCHEDULE_KEYS, *_SOURCE_KEYS),
    "row_upsert": (*_SCHEDULE_KEYS, *_SOURCE_KEYS, "apiCredentialsInAirflow"),
}

# Output column names for the string and filter config keys.
_TEXT_KEYS = {
    "dagId": "dag_id",
    "scheduleInterval": "schedule_interval",
    "lookerName": "wanted_title",
    "filesFormat": "files_format",
    "workbookName": "workbook_name",
    "bucketName": "bucket_name",
    "bucketFolder": "bucket_folder",
    "emailSubject": "subject",
    "project": "project",
    "dataset": "dataset",
    "table": "table_name",
    "apiCredentialsInAirflow": "credentials_variable",
}
_FILTER_KEYS = {"csvFilter": "csv_filter", "pdfFilter": "pdf_filter"}

# Read filters as strings to preserve their entry order. All other values keep their JSON type.
_KEY_TYPES = {
    key: "string" if key in _FILTER_KEYS else "variant"
    for keys in KEYS_BY_KIND.values()
    for key in keys
}


def parse_configs(files: DataFrame) -> DataFrame:
    """Parse each ``.json`` file into a row with one column per setting. Missing or wrongly typed settings are null.

    ``csv_filter`` and ``pdf_filter`` are filter maps. Each has a ``_form`` column that is ``object`` for a JSON
    object, ``text`` for any other value, or null if the filter is absent.
    """
    config, settings = _config_expressions()
    documents = files.where("endswith(file_path, '.json')").withColumn("config", config)
    return documents.select("*", *settings).drop("config")


def read_configs(
    spark: SparkSession, data_dir: str, config_dir: str | None = None
) -> DataFrame:
    """Read and parse configs from ``<config_dir>/<job kind>/`` if given, otherwise from the ``config_files`` table."""
    files = (
        read_config_files(spark, config_dir)
        if config_dir
        else read_table(spark, data_dir, "config_files")
    )
    return parse_configs(files)


def format_recipients() -> Column:
    """Format a job's email addresses as a ``To`` header value."""
    return F.concat_ws(", ", "emails")


def validate_configs(configs: DataFrame) -> DataFrame:
    """Add a validation ``status``: ``malformed``, ``incomplete``, ``bad_splits``, ``duplicate_id`` or ``ok``."""
    validation_error = (
        F.when(~F.col("is_object"), "malformed")
        .when(F.size("missing_keys") > 0, "incomplete")
        .when(
            F.col("job_kind").isin(*DELIVERY_KINDS)
            & F.expr("(splits > 0) IS NOT TRUE"),
            "bad_splits",
        )
    )
    status = F.coalesce(
        "problem", F.when(F.col("namesakes") > 1, "duplicate_id").otherwise("ok")
    )
    return (
        with_group_size(
            configs.withColumn("problem", validation_error),
            ["problem", "written_id"],
            "namesakes",
        )
        .withColumn("status", status)
        .drop("problem", "namesakes", "written_id")
    )


@cache
def _config_expressions() -> tuple[Column, list[Column]]:
    """Build the expressions that parse a config and extract its settings. Cached because there are many of them."""
    schema = f"struct<{', '.join(f'`{key}`: {data_type}' for key, data_type in _KEY_TYPES.items())}>"
    config = F.col("config")

    def parse_view_entry(entry: Column) -> Column:
        fields = {
            key: F.try_variant_get(entry, f"$.{key}", "variant")
            for key in ("view_name", "view_format")
        }
        return F.struct(
            *(json_string(field).alias(key) for key, field in fields.items())
        )

    return parse_json(F.col("body"), schema), [
        config.isNotNull().alias("is_object"),
        _missing_keys().alias("missing_keys"),
        F.to_json(config["dagId"]).alias("written_id"),
        *(json_string(config[key]).alias(name) for key, name in _TEXT_KEYS.items()),
        *(
            parse_filter_map(config[key]).alias(name)
            for key, name in _FILTER_KEYS.items()
        ),
        *(
            _filter_json_type(key).alias(f"{name}_form")
            for key, name in _FILTER_KEYS.items()
        ),
        F.transform(as_json_array(config["viewNames"]), parse_view_entry).alias(
            "views"
        ),
        F.transform(as_json_array(config["emails"]), json_string).alias("emails"),
        as_json_integer(config["splits"]).alias("splits"),
    ]


def _missing_keys() -> Column:
    def build_key_check_sql(key: str) -> str:
        is_null = (
            f"is_variant_null(config.`{key}`)"
            if _KEY_TYPES[key] == "variant"
            else "false"
        )
        return f"if(config.`{key}` IS NULL OR {is_null}, '{key}', NULL)"

    def build_missing_keys_sql(keys: Sequence[str]) -> str:
        return (
            f"array_compact(array({', '.join(map(build_key_check_sql, sorted(keys)))}))"
        )

    when_clauses = " ".join(
        f"WHEN job_kind = '{kind}' THEN {build_missing_keys_sql(keys)}"
        for kind, keys in KEYS_BY_KIND.items()
    )
    return F.expr(
        f"CASE WHEN config IS NULL THEN array() {when_clauses} ELSE {build_missing_keys_sql(_SCHEDULE_KEYS)} END"
    )


def _filter_json_type(key: str) -> Column:
    as_object = parse_json(F.col("body"), f"struct<{key}: map<string, variant>>")[key]
    return F.when(as_object.isNotNull(), "object").when(
        F.col("config")[key].isNotNull(), "text"
    )


@job
def job_config_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    config_dir: str | None = None,
) -> DataFrame:
    """Validate the job configs, save the valid ones to the ``jobs`` table and quarantine the rest."""
    target = target or new_run_dir(spark, "job_config_load")
    configs = validate_configs(read_configs(spark, data_dir, config_dir))
    is_valid = F.col("status") == "ok"
    valid = configs.where(is_valid).drop("body", "is_object", "status", "missing_keys")
    rejected = configs.where(~is_valid).select(
        "file_path", "job_kind", "status", "missing_keys", "body"
    )
    run_concurrently(
        lambda: save_table(valid, target, "jobs"),
        lambda: save_report(rejected, target, "rejected_configs"),
    )
    return configs.select(
        "file_path", "job_kind", "dag_id", "schedule_interval", "status", "missing_keys"
    )
