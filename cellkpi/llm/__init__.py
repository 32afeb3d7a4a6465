"""Corpus preprocessing for language-model training: cleaning, filtering and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. All of
them treat null text as empty, process text without truncation, return an empty result for empty
input, and ignore extra columns regardless of their names.
"""
