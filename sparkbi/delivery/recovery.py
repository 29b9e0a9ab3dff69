"""Resume interrupted deliveries and retry failed requests."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.delivery.answers import TRACK, USER_DAY_KEY, get_track_calls
from sparkbi.delivery.outcomes import Delivery
from sparkbi.delivery.rows import build_track_payload
from sparkbi.delivery.senders import Sender, stand_in_flaky_track, stand_in_track
from sparkbi.functions.text import is_non_empty
from sparkbi.operators.joins import Lookup, join_lookup
from sparkbi.registry import job
from sparkbi.sinks.tables import save_table
from sparkbi.sources.tables import read_table
from sparkbi.workspace import new_run_dir


def with_call_history(users: DataFrame, call_log: DataFrame) -> DataFrame:
    """Return rows with a non-empty ``external_id``, joined to the call statistics for that user and day.

    Calls are aggregated first to avoid a many-to-many join for users with multiple rows and calls.
    """
    calls = (
        get_track_calls(call_log)
        .select(*USER_DAY_KEY, "call_id", "sent_at", "ok")
        .distinct()
    )
    call_stats = calls.groupBy(*USER_DAY_KEY).agg(
        F.count("*").alias("call_count"),
        F.count_if(~F.col("ok")).alias("past_failures"),
        F.max("sent_at").alias("last_sent_at"),
    )
    joined = join_lookup(
        users.where(is_non_empty(F.col("external_id"))),
        Lookup.of(call_stats),
        USER_DAY_KEY,
        "left",
    )
    return joined.fillna(0, ["call_count", "past_failures"])


def resume_delivery(
    users: DataFrame, call_log: DataFrame, target: str, sender: Sender
) -> DataFrame:
    """Send the rows not yet delivered by a logged call or an earlier restart, and return their outcomes.

    The call log is not modified. Each restart appends its outcomes to ``target``; later restarts count them as calls.
    """
    delivery = Delivery(TRACK, sender, f"{target}/outcomes", ["record_id"])
    undelivered = (
        with_call_history(users, call_log)
        .where("call_count = past_failures")
        .select(
            "record_id",
            *USER_DAY_KEY,
            "call_count",
            "last_sent_at",
            build_track_payload(users.schema).alias("body"),
        )
    )
    resend_stats = (
        delivery.history(undelivered)
        .groupBy("record_id")
        .agg(
            F.count("*").alias("resends"),
            F.max("sent_at").alias("resent_at"),
            F.bool_or("ok").alias("accepted"),
        )
    )
    updates = {
        "call_count": "call_count + coalesce(resends, 0)",
        "last_sent_at": "greatest(last_sent_at, resent_at)",
    }
    requests = (
        undelivered.join(resend_stats, "record_id", "left")
        .where("accepted IS NOT TRUE")
        .withColumns({name: F.expr(expr) for name, expr in updates.items()})
        .select(*undelivered.columns)
    )
    return delivery.run(requests).withColumn(
        "reason", F.expr("if(call_count = 0, 'never_sent', 'failed')")
    )


def deliver_with_retries(
    requests: DataFrame, target: str, sender: Sender, retries: int
) -> DataFrame:
    """Send all requests, retry failures up to ``retries`` times, and return each request's final outcome.

    Each attempt writes its own log and reads its requests from the previous attempt's log. A restart skips
    completed attempts and sends the remaining requests of the interrupted one. Requests that fail every attempt
    are saved to the dead-letter table ``undelivered``.
    """
    if retries < 0:
        raise ValueError(f"The number of retries can't be {retries}")
    accepted_dfs = []
    for attempt in range(1, retries + 2):
        delivery = Delivery(
            TRACK, sender, f"{target}/outcomes/attempt-{attempt}", ["record_id"]
        )
        outcomes = delivery.run(
            requests.withColumn("attempt", F.lit(attempt)), resend_refused=False
        )
        accepted_dfs.append(outcomes.where("ok"))
        failed_df = outcomes.where("NOT ok")
        requests = failed_df.select(*requests.columns)
    return reduce(
        DataFrame.unionByName,
        accepted_dfs,
        save_table(failed_df, target, "undelivered"),
    )


@job
def delivery_resume(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    sender: Sender = stand_in_track,
) -> DataFrame:
    """Resume interrupted row deliveries from the call log, sending only rows the service hasn't accepted."""
    users, call_log = (
        read_table(spark, data_dir, name)
        for name in ("user_attributes", "delivery_log")
    )
    outcomes = resume_delivery(
        users, call_log, target or new_run_dir(spark, "delivery_resume"), sender
    )
    return outcomes.select(
        "record_id",
        "external_id",
        "table_partition",
        "reason",
        "call_count",
        "last_sent_at",
    )


@job
def delivery_retry_rounds(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    retries: int = 3,
    sender: Sender = stand_in_flaky_track,
) -> DataFrame:
    """Deliver the user rows, retrying only failed ones until all succeed or retries are exhausted.

    Each request includes its ``attempt`` number and the ``past_failures`` logged for its user and day. The stub
    sender replays those failures, which shows whether the retry limit would have been sufficient.
    """
    users, call_log = (
        read_table(spark, data_dir, name)
        for name in ("user_attributes", "delivery_log")
    )
    requests = with_call_history(users, call_log).select(
        "record_id",
        "external_id",
        "past_failures",
        build_track_payload(users.schema).alias("body"),
    )
    outcomes = deliver_with_retries(
        requests, target or new_run_dir(spark, "delivery_retry_rounds"), sender, retries
    )
    return outcomes.selectExpr("record_id", "external_id", "attempt AS attempts", "ok")
