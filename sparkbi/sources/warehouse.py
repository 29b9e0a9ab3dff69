"""Resolve warehouse tables by fully qualified name (``project.dataset.table``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.readiness.polls import TABLE_KEY, TableName
from sparkbi.sources.tables import is_table_name, read_table, table_path
from sparkbi.storage import Location

# Config key and default value for the dataset whose tables are stored at the root of the data directory.
DEFAULT_DATASET_CONF = ("spark.sparkbi.homeDataset", "core-prod.outbound")

# Consolidates many small tables. Each row is tagged with its project, dataset and table name.
SHARED_TABLE = "warehouse_rows"


class TableNotFound(LookupError):
    """Raised when a table does not exist in the data directory."""


def read_source(spark: SparkSession, data_dir: str, table: TableName) -> DataFrame:
    """Read ``<project>/<dataset>/<table>.parquet``, falling back to other locations if it is missing.

    The fallbacks are the data directory root (default dataset only), then matching rows in the shared table.
    """
    search_dirs = [f"{data_dir}/{table.project}/{table.dataset}"]
    if f"{table.project}.{table.dataset}" == spark.conf.get(*DEFAULT_DATASET_CONF):
        search_dirs.append(data_dir)
    for directory in search_dirs if all(map(is_table_name, table)) else ():
        if Location(spark, table_path(directory, table.table_name)).exists():
            return read_table(spark, directory, table.table_name)
    if Location(spark, table_path(data_dir, SHARED_TABLE)).exists():
        df = read_table(spark, data_dir, SHARED_TABLE)
        for column, value in zip(TABLE_KEY, table):
            df = df.where(F.col(column) == value)
        if not df.isEmpty():
            return df.drop(*TABLE_KEY)
    raise TableNotFound(".".join(table))
