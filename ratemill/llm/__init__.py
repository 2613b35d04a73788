"""Prepare text corpora for language-model training: filtering, deduplication, sharding and packing.

Each operator takes and returns DataFrames. `queries` applies them to a directory of corpus tables.
"""
