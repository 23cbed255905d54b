"""End-to-end jobs ``(spark, tables_dir) -> DataFrame`` for the standard runs, each
beside DuckDB SQL that states the same result over the raw tables."""
