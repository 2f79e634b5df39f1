"""Preparing text corpora for language-model training.

Each module holds one operator: a general function over DataFrames, and a job that
applies it to the tables of a folder. Text tables are ``documents`` (doc_id, text,
source, ...) and ``labels``; vectors are in ``embeddings``.
"""
