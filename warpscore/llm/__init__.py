"""Operators for preparing text corpora: filtering, archives, near duplicates, tokens and shards."""
