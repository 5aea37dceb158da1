"""Reusable DataFrame operators: ordered scans, windows, joins, lateness and changelogs."""
