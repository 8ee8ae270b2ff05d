"""Structured Streaming jobs over a topic read as a stream of records.

Each job checkpoints its progress after every write, so a stop and restart
resumes where it left off, and every per-batch write overwrites that batch's
own folder, so a replayed batch leaves the same result.
"""
