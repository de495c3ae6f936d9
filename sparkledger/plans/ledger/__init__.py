"""Transfer settlement, account statements and the month-end close."""
