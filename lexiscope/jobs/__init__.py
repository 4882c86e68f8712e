"""End-to-end jobs: (spark, tables_dir, ...) -> DataFrame, with DuckDB SQL stating each result."""
