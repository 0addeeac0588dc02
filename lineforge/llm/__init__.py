"""Preparing text, vectors and web pages for training language models.

Each module holds one operator over Spark DataFrames; :mod:`lineforge.llm.jobs` applies them
to a folder of Parquet tables with production settings. Nothing else in the library imports
this subpackage.
"""
