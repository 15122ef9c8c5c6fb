"""Readers for the topics, the archive and the request logs."""
