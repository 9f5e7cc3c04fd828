"""Structured Streaming jobs fed by arriving courier documents and answers."""
