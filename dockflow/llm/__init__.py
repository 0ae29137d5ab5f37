"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with at least ``doc_id`` (an integer) and ``text``, and they all
handle edge cases the same way:

* Rows with a null ``doc_id`` cannot be identified in the output and are dropped.
* Null text is treated as an empty string. Text is never truncated, regardless of length.
* Other columns are ignored, whatever their names, unless the operator documents that it reads them.
* An empty input produces an empty result with the usual schema.

Each operator documents how it handles ties and duplicate rows. Nothing else in the library imports
this package.
"""
