"""Structured Streaming jobs over the live feeds. Each one resumes from its checkpoint on restart."""
