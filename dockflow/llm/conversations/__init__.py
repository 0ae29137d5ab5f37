"""A prefix trie of conversations, to find shared prefixes and the tokens that reusing them would save.

`prefixes` computes a hash key for every prefix of every conversation, `trie` is the job that groups
them into nodes, and `rollup` aggregates values over subtrees in depth bands.
"""
