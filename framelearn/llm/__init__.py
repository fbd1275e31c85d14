"""Preparation of text corpora for language-model training.

Each module holds one operation on a corpus: secret scanning, exact vector
search, near-duplicate joins, sequence packing, sharding, quality rules,
tokenizer encoding, token accounting, main-text extraction from web pages and
URL filtering. ``jobs`` applies them to the tables of a folder.
"""
