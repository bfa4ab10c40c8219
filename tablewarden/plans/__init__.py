"""The jobs, grouped by subject.

A job takes a session and the folder that holds its input tables, and returns its result. A job
that writes also takes `out_dir`; without it the run is a trial whose tables are temporary. Beside
each group, `sql` states the same results in DuckDB's SQL, and the tests compare the two.
"""
