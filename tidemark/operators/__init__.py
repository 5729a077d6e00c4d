"""Relational building blocks: bucketed running aggregates, lateness, joins, versions,
changelogs and record parsing."""
