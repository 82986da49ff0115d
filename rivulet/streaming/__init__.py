"""Structured Streaming jobs over landed files: checkpointed, restartable, exactly once."""
