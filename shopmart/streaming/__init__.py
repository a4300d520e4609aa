"""Structured Streaming jobs over export folders: continuous landing, a log of when each
row first landed, and daily revenue that closes by landing time."""
