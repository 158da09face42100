"""Streaming jobs that update results incrementally as readings and weather observations arrive.

Readings can arrive months late and must never be dropped, so no watermark can bound the state
these jobs need. Spark's state store therefore holds only small state, one row per meter, while
history that grows with the number of readings is stored in Parquet.
"""
