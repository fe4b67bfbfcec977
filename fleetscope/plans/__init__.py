"""End-to-end jobs: each reads the input tables and returns a DataFrame.

Job functions take ``(spark, tables_dir)`` plus keyword settings, read only the
columns they need and leave physical planning to Catalyst.  Jobs with a side
effect (an export, a written table) perform it only when given an output path.
"""
