"""Helpers for reading operator input columns and avoiding column name collisions."""

from pyspark.sql import DataFrame

# Replace null text with an empty string, and invalid UTF-8 with the replacement character.
CLEAN_TEXT_EXPR = "make_valid_utf8(coalesce(CAST(text AS string), ''))"


def unique_column_name(df: DataFrame, name: str = "_work") -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
