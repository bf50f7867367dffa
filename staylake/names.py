"""Generate temporary column names that do not collide with existing columns."""

from pyspark.sql import DataFrame


def unique_column_name(df: DataFrame, name: str, *other_dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it matches no column of ``df`` or ``other_dfs``, ignoring case."""
    existing_names = {
        column.lower() for frame in (df, *other_dfs) for column in frame.columns
    }
    while name.lower() in existing_names:
        name += "_"
    return name
