"""Structured Streaming jobs: checkpointed queries, exactly-once tables."""
