"""Ready-to-run plans: each reads input tables from a directory and returns a DataFrame.

A plan has the signature `(spark, data_dir, **options)` and only wires inputs to reports, jobs and
models. Plans that write data create a new store in the shared directory. Where a plan's result can
be expressed in SQL, `sql/<plan>.sql` holds the equivalent DuckDB query, and tests compare the two.
"""
