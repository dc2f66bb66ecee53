"""One job per published table or report.

Every job takes ``(spark, tables_dir)``: it reads the landed tables of that
folder with their declared schemas, composes the operators and returns the
result as a DataFrame (jobs that publish a table write it under the shared
folder named by ``spark.checkpoint.dir`` and return what they wrote). The
``.sql`` files beside the jobs state, in DuckDB SQL over the same raw
tables, what several jobs return; the tests compare both.
"""
