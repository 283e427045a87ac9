"""Incremental jobs on Structured Streaming with checkpointed, exactly-once table updates."""
