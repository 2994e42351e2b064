"""Built-in queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Where the result can be expressed
in SQL, a ``*_SQL`` constant next to the query holds an unoptimized DuckDB reference
implementation; the tests compare the two.
"""
