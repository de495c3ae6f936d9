"""Jobs that load, update, search and report on the customer table."""
