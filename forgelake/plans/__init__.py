"""End-to-end jobs.  Each public job takes ``(spark, tables_dir)`` where
``tables_dir`` holds the raw line tables as Parquet (``commit_lines.parquet``,
``issue_lines.parquet``, ``repo_lines.parquet``, ``repo_list.parquet``) and
returns a DataFrame.  Jobs that store tables write below a fresh folder under
the session's shared checkpoint directory."""
