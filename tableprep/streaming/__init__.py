"""Streaming jobs that incrementally update the shop's tables as files arrive in the raw table directories.

No job uses a watermark, because late rows must never be dropped. Results don't depend on arrival order,
batch boundaries or restarts. Each job module has a ``<module>_sql`` counterpart with DuckDB reference queries.
"""
