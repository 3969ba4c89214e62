"""mercato: retail feed analytics on Spark.

The package turns three raw retail feeds (point-of-sale CSV uploads, a paged
online-order feed and a customer survey feed) plus catalog, register and stock
records into validated staging tables, a star schema with type-2 dimensions,
dashboard marts, data-quality scores and lineage reports.  Every step is a
lazy Spark DataFrame plan; nothing is collected to the driver except scalar
run parameters.

Layout:

* ``functions``  column expressions (parsing, text clean-up, calendar parts)
* ``sources``    readers for the raw feeds (CSV files, JSON pages, tables)
* ``operators``  reusable relational building blocks (keep-first, SCD-2,
                 ranking, paging, rule scoring, outliers, sessions, sinks)
* ``plans``      the named jobs: ingestion, extracts, dimensions, facts,
                 marts, cards, quality, job log, lineage, warehouse load
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
