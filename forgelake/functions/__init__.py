"""Column expressions shared by the jobs; all are built-in Spark functions."""

from forgelake.functions.dates import day_from_text, epoch_seconds, local_ts, utc_ts, weekday
from forgelake.functions.json import is_object, parse_doc, top_level_keys
from forgelake.functions.paths import batch_date_from_path

__all__ = [
    "batch_date_from_path", "day_from_text", "epoch_seconds", "is_object", "local_ts",
    "parse_doc", "top_level_keys", "utc_ts", "weekday",
]
