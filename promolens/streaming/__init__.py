"""Structured Streaming jobs that update tables incrementally as feed files arrive.

No job uses a watermark, because corrections arrive weeks late and some rows are dated decades in the
future. A watermark would either drop valid late data or be advanced by an invalid event time.
"""
