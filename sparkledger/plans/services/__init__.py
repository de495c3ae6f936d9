"""Responses and audits built from the web services' request log."""
