"""Structured Streaming jobs on the meter feed. Each resumes from its checkpoint on restart."""
