"""Structured Streaming versions of the incremental parts of the funnel.

Every query checkpoints its progress under the job's folder, so a restart resumes where the
last committed micro-batch ended; sinks are written idempotently per batch id, so a batch that
is replayed after a failure is neither lost nor counted twice.
"""
