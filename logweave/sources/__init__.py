"""Readers: Parquet log tables, delimited and text files, stream sources and JDBC range reads."""
