"""Restartable streaming jobs with checkpointed progress and replay-safe output."""
