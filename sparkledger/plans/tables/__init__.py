"""Table utilities: scans, control totals, referential integrity, pagination and DB extracts."""
