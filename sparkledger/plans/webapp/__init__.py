"""User activity analytics built from the web app's UI event log."""
