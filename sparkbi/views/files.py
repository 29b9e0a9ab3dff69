"""CSV writers for views: sorted wide format, or unchanged rows with a leading row index."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbi.functions.csv_text import array_to_csv, csv_header
from sparkbi.functions.names import columns_to_struct
from sparkbi.functions.paths import concat_path
from sparkbi.sinks.files import write_files
from sparkbi.views.measures import DIMENSIONS

LINE_COLUMNS = (*DIMENSIONS, "measure_names", "measure_values")


def view_path(folder: str) -> Column:
    """Build the output path ``<folder>/view_<view_id>.csv``."""
    return concat_path(f"{folder}/view_", F.col("view_id"), ".csv")


def write_wide_views(wide_df: DataFrame, files_df: DataFrame, target: str) -> DataFrame:
    """Write wide-format CSV files sorted by the dimensions.

    ``wide_df`` needs ``path``, the dimensions and ``values``. ``files_df`` needs ``path``, ``measures`` and
    ``row_count``.
    """
    dimensions = F.array(*(F.col(name).cast("string") for name in DIMENSIONS))
    wide_df = wide_df.withColumn(
        "cells", F.concat(dimensions, F.col("values").cast("array<string>"))
    )
    files_df = files_df.withColumn(
        "cells", F.concat(F.lit(list(DIMENSIONS)), "measures")
    )
    return write_files(
        wide_df.withColumn("line", array_to_csv("cells")),
        files_df.withColumn("header", array_to_csv("cells")),
        target,
        order_by=DIMENSIONS,
    )


def write_indexed_lines(
    indexed_df: DataFrame,
    files_df: DataFrame,
    target: str,
    columns: Sequence[str] = LINE_COLUMNS,
) -> DataFrame:
    """Write rows to their ``path`` in ``row_index`` order, with the index as an unnamed first column."""
    return write_files(
        indexed_df.withColumn("line", columns_to_struct(["row_index", *columns])),
        files_df.withColumn("header", F.lit(csv_header(["", *columns]))),
        target,
        position="row_index",
    )
