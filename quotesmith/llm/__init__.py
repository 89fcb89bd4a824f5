"""Preparing text corpora for language-model training: cleaning, de-duplication, scoring and packing.

Each module holds one operator on a DataFrame of documents and the query that applies it to the
``documents`` table of a folder.  Nothing else in the library depends on this subpackage.
"""
