"""Jobs over a folder of Parquet tables.

Each job takes a SparkSession and the folder holding the tables, and returns a
lazy DataFrame.  Jobs that write (layers, results tables) put their output in a
folder derived from the session's checkpoint directory.
"""
