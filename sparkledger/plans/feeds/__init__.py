"""Jobs for small record feeds: JSON files and squad lists."""
