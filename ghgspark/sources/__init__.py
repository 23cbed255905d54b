"""Inputs and outputs: declared schemas, table readers (Parquet, CSV, JSON), inventory
validation and quarantine, ZIP archives, snapshot release files, JSON crosswalk
dictionaries, and report sinks (partitioned Parquet, CSV downloads)."""
