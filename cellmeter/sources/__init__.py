"""Readers for the message topic, the event archive and directories of input tables."""
