"""Deduplication of documents, passages and byte strings."""
