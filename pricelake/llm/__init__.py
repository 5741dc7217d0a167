"""Prepare text corpora for training language models: filter, deduplicate, score, mix and shard.

Nothing else in the library depends on this package.
"""
