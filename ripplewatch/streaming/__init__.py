"""Incremental jobs: Structured Streaming sinks and daily loads.

A stateful operator keyed by device would send all of a hot device's rows in a micro-batch to one
task. To avoid this skew, only summaries go to Spark's state store, and each sink is a
``foreachBatch`` handler that runs the batch operators on the new rows together with their state.
Streaming and batch jobs therefore share one implementation of the features and the monitor.
"""
