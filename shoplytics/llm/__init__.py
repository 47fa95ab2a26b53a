"""Preparing text for language-model training: cleaning, deduplication, mixing, packing.

Nothing else in the library imports this package, so it can be left out.
"""
