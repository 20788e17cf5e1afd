"""Predefined pipelines over an extract. Each plan is a function of ``(spark, source_dir)`` that returns a DataFrame.

A plan only selects the tables and dates and calls the library; date-dependent plans also take `as_of`.
Plans that write data use a new scratch namespace, so they never modify each other's tables or the extract.
Where a plan's result for the default date can be expressed in SQL, ``sql/<plan>.sql`` provides an independent
DuckDB reference query, and the tests compare the two results.
"""
