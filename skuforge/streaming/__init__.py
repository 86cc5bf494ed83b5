"""Structured Streaming jobs: feed files applied as they land, and image requests served as
they arrive. Both checkpoint their progress and key their outputs on the micro-batch id, so a
restart neither loses nor repeats work."""
