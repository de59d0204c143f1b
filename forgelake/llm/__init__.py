"""Preparing text corpora for language-model training.

Each module holds one operator with its own general interface and, below it, the
job that applies the operator to a folder of tables.  Nothing outside this
subpackage imports it.
"""
