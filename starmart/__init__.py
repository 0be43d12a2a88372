"""starmart: a dimensional warehouse for travel bookings, built on Spark DataFrames.

The package loads operational tables, cleans them, keeps slowly changing history,
builds a star schema with deterministic keys, rolls bookings up by day, checks data
quality and answers the booking reports, all as ordinary Spark jobs.

Layout:
    functions/  column expressions (cleaning, surrogate keys, calendar attributes)
    sources/    declared raw schemas, readers, writers and durable table storage
    operators/  generic DataFrame operators (history, dimensions, lookups, checks, ...)
    plans/      the travel warehouse: staging, marts, reports, checks, change feed
    streaming/  Structured Streaming jobs over the booking change feed
"""

__version__ = "0.1.0"
