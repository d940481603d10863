"""Structured Streaming jobs: payment facts kept current as payments arrive,
and task statuses kept current as collectors' changes arrive."""
