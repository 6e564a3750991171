"""Preparation of text corpora for training language models.

Each module holds one operator on tables of documents: licence lookup, exact,
near and repeated-passage deduplication, language and quality filters,
benchmark decontamination, sharding and packing.  ``jobs`` applies them to a
folder of input tables.
"""
