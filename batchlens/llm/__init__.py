"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames.  The
corpus tables are ``documents`` (doc_id, text, ...), ``labels``,
``benchmark`` and ``pages``; :mod:`batchlens.llm.jobs` reads them from a
folder and applies the operators with their production parameters.
"""
