"""Structured Streaming jobs over the live logs. Each resumes from its checkpoint on restart."""
