"""tablecheck: reconcile tables and check data quality with Spark.

Every check takes DataFrames and returns lazy DataFrames built from Spark's own
operators, so results stay distributed however large the inputs are.  The
subpackages are:

* ``functions`` - column expressions (null-like test, text forms, name and type
  alignment).
* ``operators`` - the checks themselves: counts, key and row differences, cell
  comparison, duplicates, uniqueness, null-like values, schema comparison,
  flattening, profiling and sketches.
* ``sources`` - dataset specs, file and JDBC readers and writers, quarantine of
  malformed records.
* ``plans`` - jobs over a folder of tables: suites, results tables, the raw,
  bronze and silver layers.
* ``streaming`` - Structured Streaming jobs over landing files and lines.
"""

__version__ = "0.1.0"
