"""Micro-batch processing shared by batch replays and Structured Streaming queries."""
