"""Structured Streaming jobs, and the code that starts and supervises them."""
