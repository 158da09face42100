"""Named queries over a portfolio of buildings.

A plan is a function of ``(spark, data)`` that returns a DataFrame. Given the path to a directory
of raw tables, it computes everything it needs from them; given a ``StoredDataStages``, it reads
the tables written by a batch run. Plans share no state between calls. Plans that run a job write
to a scratch directory; use ``metermill.jobs`` or the CLI to publish to your own output directory.
"""
