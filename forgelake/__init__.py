"""forgelake: Spark jobs for code-forge activity data.

The package turns raw JSON-lines documents collected from a code forge's REST
API (commits, issues, repository metadata) into validated, keyed warehouse
tables, daily issue snapshots, committer leaderboards and a daily commit
forecast.  Every job is a DataFrame plan; I/O happens at the edges.

Sub-packages:

- ``functions``  column expressions (JSON parsing, date keys, paths)
- ``sources``    readers for line tables, the raw zone and the REST API
- ``operators``  DataFrame -> DataFrame building blocks
- ``sinks``      writers for the raw zone, CSV splits and keyed tables
- ``plans``      end-to-end jobs taking ``(spark, tables_dir)``
- ``streaming``  Structured Streaming variants of the ingest jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
