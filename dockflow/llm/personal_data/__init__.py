"""Detects personal data (PII) using only built-in Spark functions.

`mentions` extracts rule-matched identifiers and other candidate tokens, `bootstrap` uses the rule
matches to learn which contexts indicate personal data, and `detection` is the job that annotates
each document with its spans.
"""
