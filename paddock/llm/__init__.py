"""Preparation of text corpora for training language models: deduplication, cleaning, scoring, packing."""
