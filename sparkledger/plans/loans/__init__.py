"""Reminders and reports on the loan book."""
