"""Typed readers and writers: input tables, user files and Parquet stores."""
