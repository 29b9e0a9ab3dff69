"""Expand configured jobs into scheduler tasks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.functions.text import spaces_to_underscores
from sparkbi.plans.configs import DELIVERY_KINDS, read_configs
from sparkbi.registry import job
from sparkbi.sinks.tables import save_table
from sparkbi.workspace import new_run_dir

# Task IDs and task ID prefixes used by the scheduler.
DASHBOARD_EXPORT_TASK = "looker_files_to_gcp_bucket"
DASHBOARD_MAIL_TASK = "looker_gcp_bucket_files_to_email"
VIEW_TASK_PREFIX = "tableau_files_view_"
WORKBOOK_MAIL_TASK = "gcp_bucket_files_to_email"
SENSOR_TASK_PREFIX = "sensor_"
SPLIT_TASK_PREFIX = "split_"


def plan_tasks(configs: DataFrame) -> DataFrame:
    """Return one row per job and task. A task can start once all earlier stages of its job have finished."""
    kind = F.col("job_kind")

    def build_task(
        task_id: Column | str, stage: int, splits: Column | None = None
    ) -> Column:
        return F.struct(
            F.lit(task_id).alias("task_id"),
            F.lit(stage).alias("stage"),
            F.lit(splits).alias("splits"),
        )

    def build_view_task(view_name: Column) -> Column:
        return build_task(
            F.concat(F.lit(VIEW_TASK_PREFIX), spaces_to_underscores(view_name)), 1
        )

    view_tasks = F.transform(
        F.array_compact(F.coalesce("views.view_name", F.array())), build_view_task
    )
    sensor_task = build_task(F.concat(F.lit(SENSOR_TASK_PREFIX), "table_name"), 1)
    is_valid_delivery = (
        kind.isin(*DELIVERY_KINDS)
        & F.col("table_name").isNotNull()
        & (F.col("splits") > 0)
    )
    tasks = (
        F.when(
            kind == "dashboard",
            F.array(
                build_task(DASHBOARD_EXPORT_TASK, 1), build_task(DASHBOARD_MAIL_TASK, 2)
            ),
        )
        .when(
            kind == "workbook",
            F.array_append(
                F.array_distinct(view_tasks), build_task(WORKBOOK_MAIL_TASK, 2)
            ),
        )
        .when(
            is_valid_delivery,
            F.array(sensor_task, build_task(SPLIT_TASK_PREFIX, 2, F.col("splits"))),
        )
    )
    return (
        configs.where(F.col("dag_id").isNotNull())
        .select("file_path", "dag_id", "job_kind", F.inline(tasks))
        .selectExpr("*", "explode_outer(sequence(0, splits - 1)) AS split_no")
        .selectExpr(
            "file_path",
            "dag_id",
            "concat_ws('', task_id, split_no) AS task_id",
            "int(stage + if(job_kind = 'bulk_upload', coalesce(split_no, 0), 0)) AS stage",
        )
    )


@job
def job_task_plan(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    config_dir: str | None = None,
) -> DataFrame:
    """Expand the job configs into tasks and stages, and save them to the ``task_plan`` table."""
    target = target or new_run_dir(spark, "job_task_plan")
    return save_table(
        plan_tasks(read_configs(spark, data_dir, config_dir)), target, "task_plan"
    )
