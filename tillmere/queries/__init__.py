"""All jobs and reports, exposed as functions that take `(spark, extract_dir)` and return a result.

Reports read the extract directly. Batch and streaming jobs run against it in a sandbox lake, so changes
can be tested on real data without affecting production. Default parameters assume an extract covering
January to April 2025.

Where a query can be expressed in SQL, `sql/<name>.sql` provides an independent DuckDB implementation.
"""
