"""aroundtime: describe what happened around a moment in time, on Spark.

Given anchor rows (orders dispatched to devices) and event logs of the same
devices (endpoint polls, connectivity status rows), the library counts events
in windows around each anchor, breaks the counts down by code, finds the
nearest earlier and later events and the last known state, and assembles one
wide row per anchor. Every operator is a function from DataFrames to a
DataFrame, built from Spark's own relational operators so that Catalyst plans
it and it scales with the cluster.

Subpackages:

* ``functions``  column expressions: time arithmetic, key handling, labels.
* ``operators``  reusable DataFrame operators: interval join, as-of join,
  bucketed running windows, discovered pivots.
* ``sources``    table loading, CSV input/output and tar.gz bundle scans.
* ``plans``      the jobs built from those operators (the order context
  report and the device analytics around it).
* ``streaming``  Structured Streaming versions of the jobs that must keep up
  with arriving rows.
"""

__version__ = "0.1.0"
