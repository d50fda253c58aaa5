"""Structured Streaming monitors: freshness over the commit log and volume alerts over the
metric history, each restartable from its checkpoint."""
