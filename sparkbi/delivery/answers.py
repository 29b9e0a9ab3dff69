"""Parse and classify service responses, both from new calls and from the call log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.functions.json_text import (
    as_json_integer,
    extract_json_fields,
    json_string,
    parse_json,
)
from sparkbi.functions.text import is_non_empty
from sparkbi.registry import job
from sparkbi.sources.tables import read_table

# Service names for row upserts, row patches and bulk uploads, respectively.
TRACK = "track"
PROFILE = "profile"
IMPORT = "import"

# The message or status code each service returns when it accepts a request.
ACCEPTED_MESSAGE = "success"
ACCEPTED_STATUS = {PROFILE: 200, IMPORT: 202}

USER_DAY_KEY = ("table_partition", "external_id")


def extract_response_message(body: Column) -> Column:
    """Extract a response's top-level message, for comparison with a known value."""
    return parse_json(body, "struct<message: string>")["message"]


def extract_response_status(body: Column) -> Column:
    """Extract a response's top-level status, or null if it is not an unquoted integer."""
    return parse_json(body, "struct<status: bigint>")["status"]


def is_accepted(service: Column, body: Column) -> Column:
    """Check whether the service accepted the request, parsing only the response field that indicates success."""
    return _matches_success_response(
        service, extract_response_message(body), extract_response_status(body)
    )


def is_complete(body: Column, sent_count: Column) -> Column:
    """Check that an import response's record count, if present, equals ``sent_count``."""
    return F.coalesce(
        parse_json(body, "struct<records: bigint>")["records"] == sent_count,
        F.lit(True),
    )


def classify_responses(calls: DataFrame) -> DataFrame:
    """Replace each call's ``body`` with its ``api_status``, ``detail`` text and ``ok`` flag."""
    parsed = calls.withColumn(
        "body", extract_json_fields(F.col("body"), ["status", "message", "title"])
    )
    status = as_json_integer(F.col("body.status"))
    message = json_string(F.col("body.message"))
    detail = F.coalesce(message, json_string(F.col("body.title")))
    columns = {
        "api_status": status,
        "detail": detail,
        "ok": _matches_success_response(F.col("service"), message, status),
    }
    return parsed.withColumns(columns).drop("body")


def with_success_flag(calls: DataFrame) -> DataFrame:
    """Add an ``ok`` column indicating whether each logged call succeeded."""
    return calls.withColumn("ok", is_accepted(F.col("service"), F.col("body")))


def get_track_calls(call_log: DataFrame) -> DataFrame:
    """Return logged row upserts with a non-empty user key, renamed to ``external_id``, and an ``ok`` flag."""
    calls = call_log.where(
        (F.col("service") == TRACK) & is_non_empty(F.col("user_key"))
    )
    return with_success_flag(calls).withColumnRenamed("user_key", "external_id")


def _matches_success_response(
    service: Column, message: Column, status: Column
) -> Column:
    is_success = F.when(service == TRACK, message == ACCEPTED_MESSAGE)
    for service_name, expected_status in ACCEPTED_STATUS.items():
        is_success = is_success.when(service == service_name, status == expected_status)
    return F.coalesce(is_success, F.lit(False))


@job
def delivery_answer_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the raw responses in the call log, returning one outcome per call."""
    calls = (
        read_table(spark, data_dir, "delivery_log")
        .select("call_id", "service", "user_key", "body")
        .distinct()
    )
    return classify_responses(calls)
