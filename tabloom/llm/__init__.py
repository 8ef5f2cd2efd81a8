"""Preparation of text corpora for language-model training, as Spark jobs.

Deduplication, quality filtering, tokenisation and packing of a ``documents``
table, text extraction from web pages, repair of conversations, licence
detection and resolution of archived web captures.
"""
