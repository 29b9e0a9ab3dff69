"""Delivery jobs that send one API request per row."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkbi.delivery.answers import PROFILE, TRACK, USER_DAY_KEY
from sparkbi.delivery.outcomes import Delivery, Lanes
from sparkbi.delivery.senders import Sender, stand_in_profile, stand_in_track
from sparkbi.functions.json_text import to_json_record
from sparkbi.functions.text import is_non_empty
from sparkbi.operators.numbering import add_row_numbers, split_rows
from sparkbi.readiness.polls import TableName, is_loaded
from sparkbi.registry import job
from sparkbi.settings import get_shuffle_partitions
from sparkbi.sinks.tables import save_report
from sparkbi.sources.tables import read_table
from sparkbi.sources.warehouse import read_source
from sparkbi.workspace import new_run_dir

USER_TABLE = "core-prod.outbound.user_attributes"

_POSITION_COLUMNS = ("row_num", "split_no", "split_position")


def build_track_payload(schema: StructType, full_envelope: bool = False) -> Column:
    """Build a row's JSON payload for the track API. ``full_envelope`` adds empty events and purchases."""
    suffix = '],"events":[{}],"purchases":[{}]}' if full_envelope else "]}"
    return F.concat(F.lit('{"attributes":['), to_json_record(schema), F.lit(suffix))


def upsert_rows(
    table: DataFrame,
    target: str,
    sender: Sender,
    splits: int,
    key: str | None = None,
    shown: Sequence[str] = (),
    only_split: int | None = None,
) -> DataFrame:
    """Number and split a table, upsert all rows or only those in ``only_split``, and return one outcome per row.

    Rows are ordered and identified by the unique ``key``, or by all columns if no key is given.
    Splits run in parallel and each sends its rows in order, so a user's last write wins within a split.
    Rejections and sender errors are recorded without failing the run. A restart skips rows already accepted.
    ``shown`` lists additional columns to include in the outcomes.
    """
    keys = [key] if key else []
    numbered_df = split_rows(table, keys or table.columns, splits, only_split)
    body = build_track_payload(numbered_df.drop("split_no", "split_position").schema)
    requests_df = numbered_df.select(
        *dict.fromkeys([*keys, *shown, *_POSITION_COLUMNS]), body.alias("body")
    )
    delivery = Delivery(TRACK, sender, f"{target}/outcomes", [key or "body"])
    return delivery.run_in_lanes(requests_df, _plan_split_partitions(table, splits))


def patch_profiles(
    table: DataFrame, target: str, sender: Sender, splits: int, key: str = "record_id"
) -> DataFrame:
    """Send one profile update per row and return the outcomes. A sender error aborts the run.

    Rows without a ``user_id`` keep their row numbers but are written to the ``unsent_rows`` report instead.
    """
    numbered_df = split_rows(table, [key], splits)
    user_id = F.col("user_id")
    requests_df = numbered_df.select(
        *dict.fromkeys([key, "user_id", *_POSITION_COLUMNS]),
        F.when(
            is_non_empty(user_id), F.concat(F.lit("/"), user_id, F.lit("/profile"))
        ).alias("path"),
        to_json_record(numbered_df.drop("split_no", "split_position").schema).alias(
            "body"
        ),
    )

    def send_if_has_path(request: Mapping[str, Any]) -> str | None:
        return sender(request) if request["path"] else None

    delivery = Delivery(
        PROFILE, send_if_has_path, f"{target}/outcomes", [key], stop_on_error=True
    )
    outcomes_df = delivery.run_in_lanes(
        requests_df, _plan_split_partitions(table, splits)
    )
    save_report(
        outcomes_df.where("path IS NULL").select(*requests_df.columns),
        target,
        "unsent_rows",
    )
    return outcomes_df


def resend_users(
    table: DataFrame, users: Sequence[str], target: str, sender: Sender
) -> DataFrame:
    """Resend all rows for the given users, in ``record_id`` order per user, and return the outcomes.

    A user's rows must be sent sequentially to preserve their order. Batching limits the work per task,
    and the number of requests replayed after a task failure, regardless of how many rows a user has.
    """
    selected_df = table.where(F.col("external_id").isin(list(users)))
    numbered_df = add_row_numbers(selected_df, ["record_id"], name="send_no")
    body = build_track_payload(table.schema, full_envelope=True).alias("body")
    requests_df = numbered_df.select("record_id", *USER_DAY_KEY, "send_no", body)
    delivery = Delivery(TRACK, sender, f"{target}/outcomes", ["record_id"])
    num_partitions = max(min(len(users), get_shuffle_partitions(table.sparkSession)), 1)
    delivery.send_in_lanes(
        requests_df,
        Lanes(
            num_partitions,
            f"pmod(hash(external_id), {num_partitions})",
            "send_no - 1",
            selected_df.count(),
        ),
    )
    return delivery.outcomes(requests_df)


def _plan_split_partitions(table: DataFrame, splits: int) -> Lanes:
    row_count = table.count()
    return Lanes(
        max(min(splits, row_count), 1),
        "split_no",
        "split_position",
        -(-row_count // splits),
    )


@job
def attribute_row_delivery(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    table: str = USER_TABLE,
    splits: int = 10,
    sender: Sender = stand_in_track,
    only_split: int | None = None,
    key: str = "record_id",
) -> DataFrame:
    """Number the table's rows, partition them into splits and upsert each row through the track API.

    Rows are ordered by the unique ``key``. If the table isn't loaded yet, nothing is sent and the result is empty.
    """
    source = TableName.parse(table)
    if not is_loaded(read_table(spark, data_dir, "status_polls"), source):
        schema = f"{key} bigint, external_id string, row_num bigint, split_no int, payload string, ok boolean"
        return spark.createDataFrame([], schema)
    source_df = read_source(spark, data_dir, source)
    target = target or new_run_dir(spark, "attribute_row_delivery")
    outcomes_df = upsert_rows(
        source_df, target, sender, splits, key, ["external_id"], only_split
    )
    return outcomes_df.selectExpr(
        key, "external_id", "row_num", "split_no", "body AS payload", "ok"
    )


@job
def profile_patch_delivery(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    splits: int = 3,
    sender: Sender = stand_in_profile,
    table: str = USER_TABLE,
    key: str = "record_id",
) -> DataFrame:
    """Send one profile API update per user record and persist each outcome."""
    target = target or new_run_dir(spark, "profile_patch_delivery")
    source_df = read_source(spark, data_dir, TableName.parse(table))
    return patch_profiles(source_df, target, sender, splits, key).selectExpr(
        key,
        "row_num",
        "split_no",
        "path AS request_path",
        "body",
        "try_cast(api_status AS int)",
        "ok",
    )


@job
def selected_user_resend(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    users: Sequence[str] = ("70000000000001", "70000000000002"),
    sender: Sender = stand_in_track,
) -> DataFrame:
    """Resend the given users' rows in order, using the full track API envelope."""
    target = target or new_run_dir(spark, "selected_user_resend")
    outcomes_df = resend_users(
        read_table(spark, data_dir, "user_attributes"), users, target, sender
    )
    return outcomes_df.selectExpr(
        "record_id", "external_id", "table_partition", "send_no", "body AS payload"
    )


@job
def single_split_rerun(
    spark: SparkSession, data_dir: str, splits: int = 10, split_no: int = 3
) -> DataFrame:
    """Select one split of the numbered user table so that a failed split can be rerun independently."""
    users = read_table(spark, data_dir, "user_attributes")
    return split_rows(users, ["record_id"], splits, only=split_no).drop(
        "split_no", "split_position"
    )
