"""Preparation of text corpora for language models.

Near-duplicate removal, language identification, quality models and rules,
license scans, mixing of domains, token counts, subword sampling, chat
formatting and exact vector search.  Every module offers general functions over
DataFrames, and one function of (spark, tables_folder) that applies them to the
stored tables.  Nothing outside this package imports it.
"""
