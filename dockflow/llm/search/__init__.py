"""Ranked lexical search: exact top-k BM25 retrieval for batches of queries.

`index` builds the inverted index, `ranking` routes blocks of queries to the index shards and merges
their results, and `accumulators` runs term-at-a-time evaluation of one query on one shard.
"""
