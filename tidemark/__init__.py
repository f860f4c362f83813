"""tidemark: dimensional, fact and event modelling as Spark DataFrame jobs.

The library turns raw entity, fact and event tables into modelled tables:
cumulative dimensions, type-2 histories, deduplicated facts, date lists and
activity bitmasks, cumulative maps, monthly reduced facts, bucketed star
joins, grouping-set reports, rolling windows, streaks, and Structured
Streaming pipelines for traffic enrichment and sessionization.

Layout:

* ``sources``    reading raw tables, catalog tables, sinks and topics
* ``functions``  column expressions (classification, parsing, bit masks)
* ``operators``  reusable DataFrame -> DataFrame transformations
* ``plans``      the named jobs, each a function of (spark, data_dir)
* ``streaming``  Structured Streaming pipelines and their sinks
"""

__version__ = "0.1.0"
