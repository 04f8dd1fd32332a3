"""Job entry points. Each job takes a session and the directory of input tables, and returns a DataFrame.

Jobs that write output also take `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Most modules have a companion `_sql` module with an equivalent DuckDB SQL implementation for the tests.
"""
