"""Readers: line tables, the day-partitioned raw zone, the repository list, the REST API."""
