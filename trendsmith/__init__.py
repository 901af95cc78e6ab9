"""trendsmith: trend analytics for scored mention streams, built on Spark.

The package turns a stream of scored social-media mentions of publications into
rolled-up time tiers, global KPIs, per-publication trend metrics over five
horizons, topic rankings and short text digests. Everything is expressed as
DataFrame and Structured Streaming plans so that Catalyst plans the work and
the cluster scales it.

Layout:
    sources/    readers with declared schemas, and table writers (sinks)
    functions/  Column -> Column helpers (time arithmetic, series indicators, text)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs: one function per job, taking (spark, data_dir)
    streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
