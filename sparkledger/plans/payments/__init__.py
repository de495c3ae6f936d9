"""Analytics on payment requests, regardless of settlement outcome."""
