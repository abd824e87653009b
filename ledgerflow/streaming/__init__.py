"""Streaming sinks (append, snapshots, keyed ledgers) and the long-running jobs."""
