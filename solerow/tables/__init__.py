"""Jobs that load and maintain stored Parquet tables.

Existing files are never modified or deleted. Each job writes a new folder and commits it with a
single rename, so an interrupted job leaves the previous state readable and is safe to rerun.
"""
