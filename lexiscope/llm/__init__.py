"""Preparation of language-model training data: filtering, de-duplication, privacy, packing, search."""
