"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns a writer with its checkpoint location set, so the caller picks
the trigger. Data can arrive days late and must not be dropped, so none of these jobs uses a watermark.
"""
