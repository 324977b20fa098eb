"""Prepare a text corpus for language-model training: filtering, deduplication, scoring, packing and search.

The operators take and return DataFrames; :mod:`postlens.llm.queries` applies them to the standard tables.
"""
