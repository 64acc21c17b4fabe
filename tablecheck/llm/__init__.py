"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents or chat turns;
``jobs`` binds them to a folder of tables.
"""
