"""Preparing text for training language models: cleaning, removing copies,
tokenising, sharding and formatting large corpora."""
