"""Preparation of text corpora for language-model training.

Every module holds one operator with a general interface (DataFrame in,
DataFrame out) and the report built on it, which takes ``(spark, folder)`` and
covers every row of the folder's ``documents`` table.
"""
