"""Jobs for the country table and the XML country files."""
