"""Structured Streaming forms of the jobs: restartable, checkpointed, appending closed windows."""
