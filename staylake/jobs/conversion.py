"""File format conversion for catalog tables."""

import secrets

from pyspark.sql.functions import col

from staylake.operators.comparison import compare_days
from staylake.tables import CatalogTable
from staylake.tables.manifest import has_manifest


class FormatConversionError(RuntimeError):
    """Raised when the rows read back in the new format do not match the source table."""


def convert_format(table: CatalogTable, file_format: str) -> CatalogTable | None:
    """Store a managed table with a ``day_key`` in ``file_format``, under its name and with its history.

    A copy is written without a shuffle and compared day by day, and only then takes over the name.
    Streams that followed the table have to be rebuilt. Returns the old table, now called
    ``<name>_old_<token>``, for its owner to drop; ``None`` if there was nothing to convert.
    """
    if table.file_format == file_format.lower():
        return None
    table.require_managed()
    if has_manifest(table):
        raise ValueError(
            f"other engines read the files of {table.name} through its manifest"
        )
    table.sync_partitions()
    suffix = secrets.token_hex(4)
    source_df = table.read()
    staging_table = CatalogTable(
        table.spark,
        f"{table.name}_new_{suffix}",
        table.partition_column,
        file_format=file_format,
    )
    try:
        staging_table.create(source_df.schema)
        table.history.copy_to(staging_table.history)
        staging_table.overwrite(source_df, regroup=False)
        _validate_copy(table, staging_table)
    except Exception:
        staging_table.drop()
        raise
    old_table = table.renamed(f"{table.name}_old_{suffix}")
    try:
        staging_table.renamed(table.name)
    except Exception:
        old_table.renamed(table.name)
        raise
    return old_table


def _validate_copy(table: CatalogTable, staging_table: CatalogTable) -> None:
    columns = [name for name in table.schema().names if name != "day_key"]
    mismatches_df = compare_days(table.read(), staging_table.read(), columns).filter(
        ~col("identical")
    )
    if mismatch := mismatches_df.first():
        raise FormatConversionError(
            f"{staging_table.file_format} changes the rows of {table.name}: {mismatch.asDict()}"
        )
