"""Corpus preparation for language-model training: filtering, deduplication, search, tokenising, sharding."""
