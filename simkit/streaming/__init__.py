"""Structured Streaming jobs and the versioned state folders they commit to."""
