"""Job storage: shared scratch space for intermediate tables, and published outputs."""
