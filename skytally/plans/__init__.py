"""Job entry points. Each takes a SparkSession and the location of the input tables, and returns a DataFrame.

Jobs that write data take `output`, the target store; by default they write to a new directory under
`spark.checkpoint.dir`. Where a job's result can be expressed in SQL, `sql/` contains the equivalent DuckDB
query, and the tests compare the two results.
"""
