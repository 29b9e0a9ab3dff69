"""Apply many saved filters to one table in a single pass.

A rule is a row with a ``filters`` map. A table row matches if, for every filter with a non-empty ``allowed``,
the string column named by ``field`` equals one of the comma-separated allowed values. Null values never match,
and neither do filters whose field is not a string column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbi.functions.names import named
from sparkbi.functions.text import split_on_commas, is_non_empty
from sparkbi.operators.columns import get_text_columns
from sparkbi.operators.joins import Lookup, join_lookup


def get_referenced_columns(
    table: DataFrame, rules: DataFrame, names: Column
) -> list[str]:
    """Return the table's string columns that appear in any rule's ``names`` array."""
    text_columns = get_text_columns(table)
    references_df = rules.select(F.explode(names).alias("name")).where(
        F.col("name").isin(text_columns)
    )
    referenced_names = references_df.agg(F.collect_set("name")).first()[0]
    return [name for name in text_columns if name in referenced_names]


class RuleIndex:
    """Indexes each rule by its shortest list of allowed values, so that an equi-join finds a row's candidate rules.

    ``columns`` are the string columns that filters may reference. Rules without filters share an empty key,
    which every row probes once.
    """

    def __init__(self, rules: DataFrame, columns: Sequence[str]) -> None:
        self._columns = list(columns)
        column_names = F.lit(self._columns).cast("array<string>")
        conditions = F.transform(
            F.filter(
                F.coalesce("filters", F.array()),
                lambda entry: is_non_empty(entry["allowed"]),
            ),
            lambda entry: F.struct(
                F.regexp_count(entry["allowed"], F.lit(",")).alias("length"),
                F.coalesce(F.array_position(column_names, entry["field"]), F.lit(0))
                .cast("int")
                .alias("column"),
                F.array_distinct(split_on_commas(entry["allowed"])).alias("choices"),
            ),
        )
        index_condition = F.get("_conditions", 0)
        self._entries = Lookup.of(
            rules.withColumn("_conditions", F.sort_array(conditions))
            .where(~F.array_contains("_conditions.column", 0))
            .withColumn("_column", F.coalesce(index_condition["column"], F.lit(0)))
            .withColumn(
                "_value",
                F.explode(F.coalesce(index_condition["choices"], F.array(F.lit("")))),
            )
            .withColumns(
                {
                    f"_choices_{ordinal}": _remaining_allowed_values(ordinal)
                    for ordinal in self._numbers()
                }
            )
            .drop("filters", "_conditions")
        )

    def match(self, df: DataFrame) -> DataFrame:
        """Return one row per matching (row, rule) pair, with the columns of both."""
        values = F.array(F.lit(""), *map(named, self._columns))
        probe_df = df.select("*", F.posexplode(values).alias("_column", "_value"))
        matched_df = join_lookup(
            probe_df.where(F.col("_value").isNotNull()),
            self._entries,
            ["_column", "_value"],
        )
        for ordinal, name in zip(self._numbers(), self._columns):
            allowed_values = F.col(f"_choices_{ordinal}")
            matched_df = matched_df.where(
                allowed_values.isNull() | F.array_contains(allowed_values, named(name))
            )
        return matched_df.drop(
            "_column", "_value", *(f"_choices_{ordinal}" for ordinal in self._numbers())
        )

    def _numbers(self) -> range:
        return range(1, len(self._columns) + 1)


def _remaining_allowed_values(column_ordinal: int) -> Column:
    """Intersect a column's allowed values across all conditions after the first; null if none references it."""
    return F.expr(
        f"""aggregate(
            filter(_conditions, (condition, place) -> place > 0 AND condition.column = {column_ordinal}),
            cast(NULL AS array<string>),
            (so_far, condition) -> coalesce(array_intersect(so_far, condition.choices), condition.choices))"""
    )
