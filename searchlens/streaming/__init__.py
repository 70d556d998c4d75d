"""Structured Streaming jobs: continuous landing and the incremental leaderboard refresh."""
