"""Structured Streaming versions of the batch jobs, built from the same DataFrame transformations.

No query uses a watermark, so late data is never dropped. Each query resumes from its checkpoint
directory without losing or duplicating records.
"""
