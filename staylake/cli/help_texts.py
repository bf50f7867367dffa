"""Help text for CLI options, keyed by parameter name. Every option must have an entry here."""

from staylake.cli.options import CREDENTIAL_ENV_VARS

HELP = {
    "after_day": "keep only later days; yyyyMMdd",
    "aggregate": "the query aggregates; replace the target with its whole result after each batch",
    "as_intervals": "give validity intervals instead of changes",
    "bookings": "the booking table",
    "buckets": "the partitions by travel code, fixed for good: one for every few million bookings",
    "by": "the two columns by which rows will be looked up",
    "cents": "the milestones",
    "change_log": "the table in which the stream keeps the changes that it has applied",
    "changed_days_only": "rewrite only each batch's own days",
    "changes": "the table of corrections, cancellations and erasure requests",
    "checkpoint": "a folder of this stream's own, from which it resumes",
    "checkpoints": "a folder for the checkpoints of the chain's streams",
    "column": "the column that tells the loads apart",
    "columns": "the columns to compare besides day_key",
    "connections": "how many tasks may talk to the database at once",
    "copy": "the table that should hold the same rows",
    "count": "how many segments, or how many hotels per guest",
    "csv": "a CSV file, or a folder of them",
    "daily_revenue": "the table of revenue per hotel and day",
    "data_dir": "a folder with one <name>.parquet for each table",
    "database": "the catalog database that holds the chain's tables",
    "database_location": "where to create the catalog database if it is missing",
    "dates": "how many dates per hotel",
    "days": "how many days ahead",
    "delivered_days_only": "leave the days that the files do not hold as they are",
    "every_ms": "keep running and look for new rows at this interval",
    "file_count": "the most files to write",
    "file_format": "any format for which the cluster has a connector",
    "file_megabytes": "the file size to aim for",
    "files_per_batch": "work off a backlog in batches of at most this many files",
    "first_load_no": "stamp each batch as a load, numbered from this on, with its time of arrival",
    "folder": "the location of the folder",
    "from_load": "the first load to merge; loads that are merged already do no harm",
    "history": "print the latest writes too",
    "jdbc_url": f"the serving database; credentials come from {' and '.join(CREDENTIAL_ENV_VARS.values())}",
    "keep_current": "refresh the manifest after every later write",
    "landing": "the folder into which finished CSV files are moved",
    "late": "the table for bookings that missed their week",
    "learn_from": "the first date to learn from; yyyy-MM-dd",
    "learn_to": "the last date to learn from; yyyy-MM-dd",
    "ledger": "the table that records which files were handled",
    "load": "the number or id of the load",
    "load_no": "stamp the rows with this load number and the time of arrival",
    "model": "a folder from which to take the model, or in which to keep it if there is none yet",
    "multi_line": "read every file in one piece, not only those in which quoted line breaks are found",
    "name": "the name of the stored table, or of the plan",
    "new_columns": "further header names to load, as text",
    "now_ms": "the epoch time to count back from instead of the clock's",
    "outbox": "the table to which notifications are appended",
    "output": "write the whole result to this new folder as Parquet instead of printing its start",
    "partition_by": "the column by which to partition the target",
    "places": "the table of places or, where several can be given, the places to keep",
    "progress": "a table in which to record each batch",
    "quarantine": "the table for the rows that cannot be read",
    "query": "the SQL text",
    "rebuild": "first rebuild the served bookings and their revenue, after the booking table was rewritten",
    "rejects": "the table for what the database cannot take",
    "rename": "stored columns and their new names, as OLD=NEW",
    "repair": "also read unmistakable other formats, like 120,50 or 2021-09-06",
    "retention_hours": "a day is dropped once the time this long ago lies in it",
    "root": "the bucket, container or folder that holds the table",
    "same_header": "all files start with the same header; one that does not fails the job",
    "schema": "the schema in the serving database",
    "seen": "the table in which the stream keeps the bookings that it has met",
    "separator": "the character between fields",
    "served_bookings": "the table that the place filter writes",
    "share": "the least share of all bookings that is reported",
    "single_line": "no field holds a line break; with --same-header this saves a pass over the files",
    "source": "the table to read: database.table, or a location",
    "spreads": "how many median absolute deviations count as far",
    "start_ms": "stamp batch n with this epoch time plus n times 200 ms instead of the clock's",
    "table": "database.table, or a location",
    "target": "the table to write: database.table, or a location",
    "through_day": "the last day to move; yyyyMMdd",
    "through_load": "the last load that counts as the past",
    "tolerance": "the largest difference that still counts as equal",
    "top": "how many hotels per place and month",
    "view": "the name by which the query knows the table",
}
