"""Structured Streaming jobs.

These jobs set no event-time watermark, because late data must never be dropped. Each job stores its
checkpoints and tables in its output folder and resumes when restarted with the same folder.
"""
