"""Structured Streaming entry points. Each resumes from its checkpoint and applies every micro-batch exactly once."""
