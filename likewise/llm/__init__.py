"""Operators that prepare text corpora for language-model training.

Each module is one operator over DataFrames of documents, pages or counts;
``corpus`` holds the jobs that run them over whole tables.
"""
