"""Text preprocessing for LLM training: filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` and process each text in full.
Nothing else in the library depends on this package.
"""
