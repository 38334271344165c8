"""Preparation of training text for language models.

Operators over documents, web pages and embeddings: licence scans, source
mixing, quality rules and classifiers, near-duplicate groups, tokenisation,
exact vector search, URL filters, toxicity scores and web archives. Nothing
outside this package imports it.
"""
