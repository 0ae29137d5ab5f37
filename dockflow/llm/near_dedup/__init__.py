"""Near-duplicate detection using a Chosen Path set similarity join.

`signatures` converts texts to shingle sets and MinHash tokens, `trees` generates candidate groups
from the tokens alone, `confirmation` verifies candidates against their full shingle sets,
`regrouping` splits groups that are too large to verify, and `components` is the job that assigns
every document to a connected component.
"""
