"""Operators that prepare text for training language models.

Filters (toxicity, URL lists), near-duplicate detection (shingle joins, repeated
passages, embeddings), benchmark decontamination, language-model scores, chat
formatting, main-text extraction and mixing to target weights. Each module
holds one operator as functions on DataFrames; queries.py applies them to whole
tables.
"""
