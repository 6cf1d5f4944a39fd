"""Structured Streaming jobs that consume the point-of-sale message feed.

Each module provides `start`, which returns the running query, and `read`, which returns the job's current table.
A job stores its checkpoint and tables in one folder, and resumes from the checkpoint when restarted on that folder.
"""
