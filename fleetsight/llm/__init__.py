"""Prepare text corpora for language-model training.

Operators take DataFrames and return a DataFrame. Documents have an integer `doc_id` column and a
`text` column. Nothing else in the library depends on this package.
"""
