"""Readers: table schemas and Parquet tables, text files, broker topics and relational stores."""
