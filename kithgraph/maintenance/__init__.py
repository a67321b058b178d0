"""Tables maintained incrementally from change logs, shared by batch merges and streaming jobs.

Merges compare against the stored state, so they are idempotent under redelivered or duplicate
input. Derived tables catch up automatically after a restart.
"""
