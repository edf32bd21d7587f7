"""Structured Streaming over arriving trip files: the line source and the streaming jobs."""
