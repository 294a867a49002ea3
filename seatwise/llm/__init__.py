"""Preparing text corpora for training language models: filters for pages and
documents, near-duplicate search, decontamination, mixing and vector search."""
