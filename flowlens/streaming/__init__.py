"""Structured Streaming jobs that incrementally update stored tables.

Each class accepts streaming DataFrames from any source. Call `start` to launch its query and `read` to read its table
at any time. A query restarted with the same output folder resumes from the checkpoint stored there.
"""
