"""paddock: motor-racing results analytics on Spark.

Timing feeds become typed snapshots and result rows; stored results become
points standings with countback tie-breaks, driver statistics, playoff
qualification, elimination rounds and manufacturer standings for every
series and season in one job.

Layout:
    sources/    readers for stored tables and landed feed documents, and sinks
    functions/  column expressions (name cleaning, lap counting, labels)
    operators/  DataFrame -> DataFrame building blocks
    plans/      one function per query, taking (spark, root) and returning a DataFrame
    streaming/  Structured Streaming jobs over the feed archive
"""

__version__ = "0.1.0"
