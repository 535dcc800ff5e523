"""Reusable DataFrame operators.

* ``keys``        null-safe join keys (NULL may match NULL, or nothing).
* ``sequence``    running aggregates and previous-row values along time,
                  split into (key, time bucket) partitions with a carry
                  between buckets, so one busy key never lands in one task.
* ``temporal``    interval join, as-of join (backward and forward), edge
                  counts for wide windows and trailing range counts.
* ``relational``  equi-join with suffixes, feature attachment, top-k per
                  group, column prefixes.
* ``pivot``       counts per discovered category as map columns or as
                  flat columns.
"""
