"""Named entry points. Each takes a SparkSession and a folder of tables and returns a DataFrame.

No entry point modifies the input folder. Reports only read it. Job entry points run in a temporary
warehouse under ``spark.checkpoint.dir`` and return the job's output. That warehouse is seeded from
the folder's tables where needed and lasts for the lifetime of the application. Each job entry point
is therefore a dry run of the corresponding job in :mod:`hazemart.plans` or
:mod:`hazemart.streaming`, which writes in place.

The ``sql`` folder specifies each query's result in DuckDB SQL; see :mod:`hazemart.queries.specs`.
"""
