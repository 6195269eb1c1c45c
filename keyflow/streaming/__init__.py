"""Structured Streaming forms of the keyed jobs and a small runner."""
