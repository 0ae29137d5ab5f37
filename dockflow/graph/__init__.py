"""Iterative algorithms on the ride graph, implemented with joins and aggregations.

The graph is an edge DataFrame of ``from_uid``, ``to_uid`` and ``rides``. No step collects a node's
neighbours into a list, so a high-degree node is just a skewed join key that adaptive query
execution splits. Each iteration is checkpointed to shared storage, so losing an executor recomputes
at most that iteration.
"""
