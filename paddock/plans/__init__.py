"""Queries: one function per query, each taking ``(spark, root)``.

``root`` is a folder holding the stored tables as ``<name>.parquet``. Each
function returns a lazy DataFrame over every race, series and season found
there. Modules may also carry reference SQL for a query, as a constant named
after what it computes, used by the test suite to check the Spark plan.
"""
