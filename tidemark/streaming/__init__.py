"""Structured Streaming jobs.

``builtin`` holds operators that Spark streams run natively (watermarked windows,
stream-stream joins, unions).  The other modules run per micro-batch through
``foreachBatch`` where a job's rule needs state Spark does not keep: the exact
arrival-order late rule, changelogs with retractions, keyed upserts, and enrichment from
a dimension that keeps changing.  Their state lives in versioned tables under the shared
checkpoint folder, keyed by micro-batch id, so a replayed batch rewrites the same
version and a restarted query continues where it stopped.
"""
