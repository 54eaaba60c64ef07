"""Parse the log's composite columns: the problem hierarchy and the two ``~~``-delimited lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    col,
    get,
    lit,
    octet_length,
    replace,
    split,
    substring_index,
    try_divide,
    when,
)

LIST_SEPARATOR = "~~"

# An opportunity count: one to nine digits, optionally signed and padded with spaces.
OPPORTUNITY_PATTERN = r"\A *[+-]?[0-9]{1,9} *\z"


def problem_unit() -> Column:
    """Extract the first comma-separated field of the hierarchy, untrimmed."""
    return substring_index("problem_hierarchy", ",", 1)


def problem_section() -> Column:
    """Extract the second comma-separated field of the hierarchy, untrimmed; null if absent."""
    return get(split("problem_hierarchy", ",", 3), 1)


def split_list(column: str) -> Column:
    """Split a delimited list into an array, keeping empty entries; null for null input."""
    return split(column, LIST_SEPARATOR)


def entry_count(column: str) -> Column:
    """Count the entries in a delimited list; 0 for null or empty strings."""
    without_separators = replace(column, lit(LIST_SEPARATOR))
    n_separators = (octet_length(column) - octet_length(without_separators)) / len(
        LIST_SEPARATOR
    )
    return when(col(column) != "", n_separators.cast("int") + 1).otherwise(0)


def knowledge_components() -> Column:
    """Return the distinct non-empty knowledge components of a row."""
    return array_distinct(array_remove(split_list("kc_default"), ""))


def parse_opportunity_count(entry: Column) -> Column:
    """Parse an opportunity list entry as an integer; null if it is malformed."""
    return when(entry.rlike(OPPORTUNITY_PATTERN), entry.try_cast("int"))


def opportunity_avg() -> Column:
    """Average a row's opportunity counts: 0 if there are none, null if any is malformed."""
    column = "opportunity_default"
    total = aggregate(
        split_list(column),
        lit(0).cast("bigint"),
        lambda acc, entry: acc + parse_opportunity_count(entry),
    )
    return when(col(column) != "", try_divide(total, entry_count(column))).otherwise(
        0.0
    )


def parsed_fields() -> dict[str, Column]:
    """Return all row-level derived columns as a mapping for ``withColumns``."""
    return {
        "problem_unit": problem_unit(),
        "problem_section": problem_section(),
        "kc_count": entry_count("kc_default"),
        "opportunity_avg": opportunity_avg(),
    }
