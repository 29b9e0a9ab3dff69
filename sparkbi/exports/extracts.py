"""Schema evolution for published extracts, and weekly aggregates in long format."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkbi.functions.dates import week_suffix
from sparkbi.operators.columns import insert_after
from sparkbi.registry import job
from sparkbi.sinks.tables import save_counts, save_csv, save_table
from sparkbi.sources.csv import read_csv
from sparkbi.sources.tables import read_table, table_path
from sparkbi.storage import Location
from sparkbi.workspace import materialize, new_run_dir

WEEKLY_MEASURES = (
    "total_impressions",
    "clicks",
    "impression_cost_usd",
    "orders_att",
    "orders_total_amount_usd_att",
)


def publish_csv(
    spark: SparkSession, path: str, schema: StructType | str, target: str, name: str
) -> DataFrame:
    """Load CSV files with an explicit schema and publish them as the table ``name``.

    The input is materialized before overwriting an existing table, so a schema mismatch leaves that table intact.
    """
    source_df = read_csv(spark, path, schema)
    if Location(spark, table_path(target, name)).exists():
        source_df = materialize(source_df)
    published_df = save_table(source_df, target, name)
    save_counts(spark, {"loaded": published_df.count()}, target, "load_counts")
    return published_df


def add_extract_column(
    extract_df: DataFrame,
    target: str,
    old_name: str,
    new_name: str,
    column: str,
    anchor: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Publish a new version of an extract with an empty string column inserted after ``anchor``.

    CSV dumps of both versions remain in ``target``. ``schema`` sets the column types of the new version;
    by default, existing columns keep their types.
    """
    if new_name == old_name:
        raise ValueError(
            "The new version needs a name of its own, so that the old one stays as it is"
        )
    spark = extract_df.sparkSession
    add_column = partial(insert_after, anchor=anchor, name=column, value=F.lit(""))
    new_schema = add_column(extract_df).schema
    reloaded_df = read_csv(
        spark, save_csv(extract_df, target, old_name), extract_df.schema
    )
    return publish_csv(
        spark,
        save_csv(add_column(reloaded_df), target, new_name),
        schema or new_schema,
        target,
        new_name,
    )


def aggregate_weekly_measures(
    extract_df: DataFrame, dimensions: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the measures by week and dimensions, then unpivot the totals to one row per measure."""
    weekly_df = extract_df.groupBy(
        week_suffix(F.col("date_day")).alias("week_suffix"), *dimensions
    ).agg(*(F.sum(measure).alias(measure) for measure in measures))
    return weekly_df.unpivot(
        ["week_suffix", *dimensions], list(measures), "measure_names", "measure_values"
    )


@job
def extract_add_column(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    old_name: str = "ads_extract",
    new_name: str = "ads_extract_v2",
    column: str = "new_column_test",
    anchor: str = "campaign_target",
    schema: str | None = None,
) -> DataFrame:
    """Dump an extract as CSV, insert a column, and publish the reloaded result under a new name."""
    target = target or new_run_dir(spark, "extract_add_column")
    extract_df = read_table(spark, data_dir, old_name)
    return add_extract_column(
        extract_df, target, old_name, new_name, column, anchor, schema
    )


@job
def extract_weekly_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the wide advertising extract by week and unpivot it to the long format used for view exports."""
    return aggregate_weekly_measures(
        read_table(spark, data_dir, "ads_extract"),
        ["site", "product_type"],
        WEEKLY_MEASURES,
    )
