"""Structured Streaming jobs: keyed upserts, the alert ledger, hourly counts and sessions.

Every stream reads its raw source with the declared schema, keeps its state in versioned
tables under the shared folder and records the micro-batch id with each write, so a batch that
is replayed after a restart is recognised and skipped.
"""
