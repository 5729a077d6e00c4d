"""Event-time analytics over order feeds, built on Spark SQL and Structured Streaming.

Every operator is a function from DataFrames to DataFrames.  ``sources`` reads the
feeds with declared schemas, ``functions`` holds column expressions, ``operators``
holds the reusable relational building blocks (windows, interval and as-of joins,
arrival-order lateness, changelogs, record parsing, sketches), ``plans`` composes
them into the named jobs, and ``streaming`` runs the same logic on file streams.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
