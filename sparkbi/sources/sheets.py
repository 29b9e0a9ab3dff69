"""Read spreadsheet ranges as rows of ``sheet_url``, ``row_no`` and ``cells``, where row 0 is the header."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.functions.csv_text import parse_csv_fields
from sparkbi.operators.joins import Lookup, join_lookup
from sparkbi.sources.folders import read_lines
from sparkbi.sources.tables import read_table


def read_sheets(
    spark: SparkSession, data_dir: str, sheets_dir: str | None = None
) -> DataFrame:
    """Read sheets from the CSV files in ``sheets_dir`` if given, otherwise from the ``sheet_rows`` table."""
    if not sheets_dir:
        return read_table(spark, data_dir, "sheet_rows")
    parse_error = F.raise_error(
        F.format_string("Line %d of %s is no CSV record", "line_no", "file_name")
    )
    return read_lines(spark, sheets_dir).select(
        F.col("file_name").alias("sheet_url"),
        F.col("line_no").alias("row_no"),
        F.coalesce(parse_csv_fields(F.col("line_text")), parse_error).alias("cells"),
    )


def promote_header(sheet_rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Extract named columns using each sheet's header row. ``columns`` maps each output column to its header text.

    Column order can vary by sheet, and for duplicate headers the first occurrence is used. A value is null if the
    row is too short, or if the sheet lacks that header or has no header row.
    """
    column_indices = F.array(
        *(
            F.array_position("cells", header).cast("int") - 1
            for header in columns.values()
        )
    )
    headers = sheet_rows.where(F.col("row_no") == 0).select(
        "sheet_url", column_indices.alias("places")
    )
    data_rows = join_lookup(
        sheet_rows.where(F.col("row_no") != 0),
        Lookup.of(headers),
        ["sheet_url"],
        "left",
    )
    return data_rows.select(
        "sheet_url",
        "row_no",
        *(
            F.expr(f"get(cells, places[{position}])").alias(name)
            for position, name in enumerate(columns)
        ),
    )
