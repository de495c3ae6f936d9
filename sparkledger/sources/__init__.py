"""Readers with declared schemas: Parquet tables, a relational database, and landed files."""
