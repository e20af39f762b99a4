"""Operators that prepare text corpora for training language models: cleaning, duplicates,
benchmark leaks, secrets, page text, URL filters, archives, packing, sharding and token files."""
