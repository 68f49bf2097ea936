"""Structured Streaming jobs over the origination feed.

Landed feed files are read with a declared schema (no inference), payloads
are parsed with the same expressions as batch jobs, and every query keeps a
checkpoint so a restart resumes after the last committed micro-batch.
"""
