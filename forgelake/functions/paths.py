"""Raw-zone path parsing: ``<folder>/YYYY/MM/DD/data.json`` day batches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def batch_parts(path: Column | str, folder: str) -> tuple[Column, Column, Column]:
    """Year, month and day captured from a daily batch path (null when no match)."""
    p = F.col(path) if isinstance(path, str) else path
    pattern = rf"^{folder}/([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}})/data\.json$"
    ok = p.rlike(pattern)
    parts = [F.when(ok, F.regexp_extract(p, pattern, i).cast("int")) for i in (1, 2, 3)]
    return parts[0], parts[1], parts[2]


def batch_date_from_path(path: Column | str, folder: str) -> Column:
    """The real calendar date a daily batch path names, else null."""
    y, m, d = batch_parts(path, folder)
    return _make_date(y, m, d)


def _make_date(y: Column, m: Column, d: Column) -> Column:
    # try_to_date of the zero-padded text rejects impossible dates like 2023/02/30.
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    return F.when(y.isNotNull(), F.try_to_date(text, "yyyy-MM-dd"))
