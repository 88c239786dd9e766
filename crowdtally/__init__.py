"""crowdtally: Spark batch and streaming jobs for crowdfunding campaigns, title ratings and text.

The package turns landed, messy tables (campaign fields kept as text, raw CSV export lines,
tab-split rating fields, free-text lines) into typed tables, rankings and reports.  Every job is a
DataFrame plan: readers and cleaning steps are built from Spark SQL expressions, so Catalyst prunes
columns, pushes filters into the Parquet scan and plans partial aggregation before each shuffle.

Layout:

* ``sources``   -- reading tables and CSV lines, writing tables and text lines.
* ``functions`` -- column expressions: number, date and token parsing, rendering.
* ``operators`` -- reusable DataFrame steps: de-duplication, grouped counts, top-k, ranking.
* ``plans``     -- the jobs themselves, each a function of ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of the jobs, restartable from a checkpoint.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "session"]
