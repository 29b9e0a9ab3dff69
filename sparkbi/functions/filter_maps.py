"""Filter maps: ordered lists of ``(field, allowed)``, where ``allowed`` is one value or a comma-separated list."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkbi.functions.json_text import json_string, parse_json
from sparkbi.functions.text import form_encode

# Sentinel key that configs use to indicate no filter.
NO_FILTER_KEY = "none"


def parse_filter_map(text: Column) -> Column:
    """Parse a JSON object's string-valued entries in source order. Return null if the text is not an object.

    Strings may use single or double quotes. A duplicate key keeps its first position and its last value.
    """

    def deduplicate_keys(entries: Column) -> Column:
        def get_last_value(key: Column) -> Column:
            return F.element_at(
                F.filter(entries, lambda entry: entry["key"] == key), -1
            )["value"]

        return F.transform(
            F.array_distinct(entries["key"]),
            lambda key: F.struct(
                key.alias("field"), json_string(get_last_value(key)).alias("allowed")
            ),
        )

    raw_entries = F.map_entries(
        parse_json(text, "map<string, variant>", single_quotes=True)
    )
    unique_entries = F.transform(F.array(raw_entries), deduplicate_keys)[0]
    return F.filter(
        unique_entries,
        lambda entry: (entry["field"] != NO_FILTER_KEY) & entry["allowed"].isNotNull(),
    )


def get_filter_value(filters: Column, field: Column) -> Column:
    """Return the allowed value for ``field``, or null if the field is not in the filter map."""
    return F.get(F.filter(filters, lambda entry: entry["field"] == field), 0)["allowed"]


def override_filters(saved_filters: Column, overrides: Column) -> Column:
    """Replace saved filter values with the matching ``overrides``. No filter is added or removed."""
    return F.transform(
        saved_filters,
        lambda entry: F.struct(
            entry["field"].alias("field"),
            F.coalesce(
                get_filter_value(overrides, entry["field"]), entry["allowed"]
            ).alias("allowed"),
        ),
    )


def filtered_file_name(title: Column, filters: Column, extension: str) -> Column:
    """Build ``<title> - <value> - <value><extension>`` so the file name shows which filters were applied."""
    return F.concat(F.concat_ws(" - ", title, filters["allowed"]), F.lit(extension))


def build_query_string(filters: Column) -> Column:
    """Format the filters as URL-encoded ``field=value`` pairs joined by ``&``."""
    pairs = F.transform(
        filters,
        lambda entry: F.concat_ws(
            "=", form_encode(entry["field"]), form_encode(entry["allowed"])
        ),
    )
    return F.array_join(pairs, "&")
