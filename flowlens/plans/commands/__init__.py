"""Batch processing of requests to get, start, complete and skip tasks."""
