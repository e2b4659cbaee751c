"""Built-in queries: each takes ``spark`` and ``data_dir``, a directory of input tables, and returns a DataFrame.

Queries that write output take an optional ``output_dir``. By default they write to a new directory in
shared working storage, which is kept for the lifetime of the Spark application.
"""
