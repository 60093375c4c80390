"""Incremental jobs built on Structured Streaming.

Each call processes the data that has arrived since the last call with the same `output`, updates the
output tables and returns the cumulative result. Processing is exactly-once: after an interruption
at any point, the next call resumes without data loss or double counting.
"""
