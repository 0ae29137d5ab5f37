"""Deduplication of long repeated substrings, using a logarithmic family of sparse suffix arrays.

`sampling` selects the suffixes to index, `index` maintains the suffix arrays and scans new batches
against them, `extension` computes the common prefix length of matching suffixes, and `removal` is
the job that removes the duplicate spans from the texts. With `units`, the same index also finds
repeated word sequences.
"""
