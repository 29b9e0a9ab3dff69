"""Parse and normalize downloaded view CSVs. Each file has its own header, and all are processed in one pass."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbi.functions.csv_text import array_to_csv, parse_csv_fields
from sparkbi.functions.numbers import DECIMAL_PATTERN
from sparkbi.operators.joins import Lookup, join_lookup
from sparkbi.operators.numbering import add_row_numbers
from sparkbi.operators.pivot import (
    MEASURE_NAMES,
    MEASURE_VALUES,
    align_values_to_layout,
    collect_cells,
    aggregate_measure_cells,
    build_measure_layouts,
)
from sparkbi.registry import job
from sparkbi.sinks.files import write_files
from sparkbi.sinks.manifests import save_manifest
from sparkbi.sinks.tables import save_report
from sparkbi.sources.folders import read_file_lines
from sparkbi.workspace import (
    materialize,
    new_run_dir,
    run_concurrently,
    materialize_partitioned,
)

_IS_ACCEPTED = "form IN ('pivot', 'plain')"


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values per file and column, ignoring malformed lines."""
    headers = Lookup.of(_parse_headers(lines))
    field = F.col("field")
    field_type = (
        F.when(field == "", "empty")
        .when(
            F.when(
                field.rlike(r"\A[+-]?[0-9]++\z"), field.try_cast("bigint")
            ).isNotNull(),
            "bigint",
        )
        .when(field.rlike(DECIMAL_PATTERN), "double")
        .when(field.rlike(r"(?i)\A(?:true|false)\z"), "boolean")
        .otherwise("string")
    )
    # An inner explode would make Spark add a filter that parses each line a second time.
    type_counts_df = (
        _parse_data_lines(lines, headers)
        .select("file_name", F.posexplode_outer("fields").alias("column_no", "field"))
        .groupBy("file_name", "column_no", field_type.alias("kind"))
        .count()
    )

    def count_fields(*type_names: str) -> Column:
        return F.sum(
            F.when(F.col("kind").isin(*type_names), F.col("count")).otherwise(0)
        )

    non_empty_count = count_fields("boolean", "bigint", "double", "string")
    inferred_type = (
        F.when(non_empty_count == 0, "empty")
        .when(non_empty_count == count_fields("boolean"), "boolean")
        .when(non_empty_count == count_fields("bigint"), "bigint")
        .when(non_empty_count == count_fields("bigint", "double"), "double")
        .otherwise("string")
    )
    return (
        headers.rows.select(
            "file_name", F.posexplode("names").alias("column_no", "column_name")
        )
        .join(type_counts_df, ["file_name", "column_no"], "left")
        .groupBy("file_name", "column_no", "column_name")
        .agg(
            inferred_type.alias("inferred_type"),
            non_empty_count.alias("filled_count"),
            count_fields("empty").alias("empty_count"),
        )
    )


class ParsedDownloads:
    """CSV lines, parsed once and partitioned by ``form`` so that each step reads only the partition it needs."""

    def __init__(self, lines: DataFrame, file_metadata_df: DataFrame) -> None:
        self._lines = lines
        self._shapes = Lookup.of(file_metadata_df)
        is_malformed = F.col("fields").isNull()
        column_updates = {
            "line_text": F.when(is_malformed, F.col("line_text")),
            "form": F.expr("nvl2(fields, form, 'dropped')"),
        }
        self._records = materialize_partitioned(
            _parse_data_lines(lines, self._shapes)
            .withColumns(column_updates)
            .drop("names"),
            "form",
        )
        self._plain = self._records.where("form = 'plain'").select(
            "file_name", "line_no", "fields"
        )

    def long_lines(self) -> DataFrame:
        """Return the long-format rows to pivot, with ``dimensions``, measure ``name`` and raw ``printed`` value."""
        records_df = self._records.where("form = 'pivot'").withColumn(
            "dimensions", without_measures("fields")
        )
        return records_df.selectExpr(
            "*", "fields[name_at] AS name", "fields[value_at] AS printed"
        )

    def plan_files(self, layouts_df: DataFrame) -> Lookup:
        """Derive each file's final ``form``, ``header`` and ``row_count`` from the wide layouts and any ``refusal``."""
        plain_counts_df = self._plain.groupBy("file_name").agg(
            F.count("*").alias("row_count")
        )
        files_df = self._shapes.rows.join(
            layouts_df.unionByName(plain_counts_df, allowMissingColumns=True),
            "file_name",
            "left",
        )
        wide_header = F.concat(
            without_measures("names"), F.coalesce("measures", F.array())
        )
        return Lookup.of(
            files_df.select(
                "file_name",
                "measures",
                F.coalesce("refusal", "form").alias("form"),
                F.when(F.col("form") == "pivot", wide_header)
                .otherwise(F.array_prepend("names", ""))
                .alias("header"),
                F.coalesce("row_count", F.lit(0)).alias("row_count"),
            )
        )

    def write(
        self,
        wide_df: DataFrame,
        file_plan: Lookup,
        target: str,
        incomplete_df: DataFrame | None = None,
    ) -> DataFrame:
        """Write the pivoted and plain files, and return ``file_name``, ``header`` and ``cells`` for every row.

        Pivoted rows are sorted by ``row_index`` if present, otherwise by their dimensions. Rejected files are
        reported in ``refused_files``. Malformed lines and rows in ``incomplete_df`` are reported in ``dropped_lines``.
        """
        indexed_df = add_row_numbers(
            self._plain, ["line_no"], within=["file_name"], name="row_index", start=0
        )
        plain_df = join_lookup(
            indexed_df, file_plan.select("file_name", "header"), ["file_name"]
        )
        output_df = wide_df.selectExpr(
            "*",
            "concat(dimensions, transform(values, value -> nvl(value, ''))) AS cells",
        )
        output_df = output_df.unionByName(
            plain_df.selectExpr(
                "*", "array_prepend(fields, string(row_index)) AS cells"
            ),
            True,
        )
        dropped_df = self._records.where("form = 'dropped'").select(
            "file_name", "line_no", "line_text"
        )
        if incomplete_df is not None:
            dropped_df = dropped_df.union(
                incomplete_df.select(
                    "file_name", "line_no", array_to_csv("fields", quote_empty=False)
                )
            )
        run_concurrently(
            lambda: _write(output_df, file_plan.where(_IS_ACCEPTED).rows, target),
            lambda: save_report(
                _find_rejected_files(self._lines, file_plan.rows),
                target,
                "refused_files",
            ),
            lambda: save_report(dropped_df, target, "dropped_lines"),
        )
        return output_df.select("file_name", "header", "cells")


def normalize_views(lines: DataFrame, target: str) -> DataFrame:
    """Pivot files that have measure columns, prepend a row index to the others, and write the results.

    Returns ``file_name``, ``header`` and ``cells`` for every written row. Rejected files and malformed lines are
    reported in ``refused_files`` and ``dropped_lines``.
    """
    downloads = ParsedDownloads(lines, classify_files(lines))
    group_keys = ["file_name", "dimensions"]
    cells_df = aggregate_measure_cells(
        downloads.long_lines(), group_keys, "name", "printed", "line_no"
    )
    grouped_df = materialize(collect_cells(cells_df, group_keys))
    rejection_reason = F.when(F.col("has_repeats"), "repeated_cell")
    file_plan = downloads.plan_files(
        build_measure_layouts(grouped_df, "file_name").withColumn(
            "refusal", rejection_reason
        )
    )
    return downloads.write(
        align_values_to_layout(grouped_df, build_wide_layouts(file_plan), "file_name"),
        file_plan,
        target,
    )


def classify_files(lines: DataFrame) -> DataFrame:
    """Locate the measure columns in each header and set ``form`` to ``pivot``, ``plain`` or a rejection reason."""
    classification = (
        F.when(F.col("names").isNull(), "malformed_header")
        .when(F.size(F.array_distinct("names")) < F.size("names"), "repeated_name")
        .when(F.col("value_at") < 0, "plain")
        .when(F.col("name_at") < 0, "values_without_names")
        .otherwise("pivot")
    )
    measure_columns = {"name_at": MEASURE_NAMES, "value_at": MEASURE_VALUES}
    index_exprs = {
        index_column: F.array_position("names", name).cast("int") - 1
        for index_column, name in measure_columns.items()
    }
    return (
        _parse_headers(lines)
        .withColumns(index_exprs)
        .withColumn("form", classification)
    )


def without_measures(array_column: str) -> Column:
    """Remove the measure name and value elements from an array of header names or fields."""
    return F.filter(
        array_column,
        lambda _, index: (index != F.col("name_at")) & (index != F.col("value_at")),
    )


def build_wide_layouts(file_plan: Lookup) -> Lookup:
    """Return the measures and header of each pivoted file in the plan."""
    return file_plan.where("form = 'pivot'").select("file_name", "measures", "header")


def _parse_headers(lines: DataFrame) -> DataFrame:
    return lines.where("line_no = 0").select(
        "file_name", parse_csv_fields(F.col("line_text")).alias("names")
    )


def _parse_data_lines(lines: DataFrame, headers: Lookup) -> DataFrame:
    """Parse data lines into ``fields``, which is null if a line is malformed or its field count differs from the header."""
    parsed_df = join_lookup(
        lines.where("line_no != 0"), headers, ["file_name"]
    ).withColumn("fields", parse_csv_fields(F.col("line_text")))
    return parsed_df.withColumn(
        "fields",
        F.when(F.array_size("fields") == F.array_size("names"), F.col("fields")),
    )


def _find_rejected_files(lines: DataFrame, files_df: DataFrame) -> DataFrame:
    all_files_df = (
        lines.select("file_name")
        .distinct()
        .join(files_df, "file_name", "left")
        .fillna("no_header", ["form"])
    )
    return all_files_df.where(f"NOT ({_IS_ACCEPTED})").selectExpr(
        "file_name", "form AS reason"
    )


def _write(output_df: DataFrame, files_df: DataFrame, target: str) -> None:
    path = F.col("file_name")
    manifest = write_files(
        output_df.withColumns(
            {"path": path, "line": array_to_csv("cells", quote_empty=False)}
        ),
        files_df.withColumns(
            {"path": path, "header": array_to_csv("header", quote_empty=False)}
        ),
        target,
        order_by=["row_index", "dimensions"],
    )
    save_manifest(manifest, target, "written_files")


@job
def view_csv_normalize(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Pivot downloaded view CSVs with measure columns to wide format, and pass the others through.

    Reads from ``files_dir`` if given, otherwise from the ``views`` folder of the ``file_lines`` table.
    """
    lines = read_file_lines(spark, data_dir, "views", files_dir)
    return normalize_views(lines, target or new_run_dir(spark, "view_csv_normalize"))


@job
def csv_schema_inference(
    spark: SparkSession, data_dir: str, files_dir: str | None = None
) -> DataFrame:
    """Infer the column types of every downloaded view CSV from all of its lines."""
    return infer_column_types(read_file_lines(spark, data_dir, "views", files_dir))
