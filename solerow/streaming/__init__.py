"""Deduplication of unbounded feeds with Structured Streaming.

Each job stores its checkpoint, state and output under one folder. A job restarted with the same
folder resumes from its checkpoint, and replaying a micro-batch after a failure is idempotent.
"""
