"""Prepare a text corpus for language model training: filtering, deduplication, tokenization and packing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Nothing else in
the library depends on this package.
"""
