"""Structured Streaming loads into Bronze and live overview maintenance."""
