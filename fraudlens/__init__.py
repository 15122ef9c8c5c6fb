"""fraudlens: Spark-native payment fraud analytics.

Decodes transaction and alert messages, scores payments against per-user
trailing-window rules, serves alert search and statistics, archives the raw
topic as Parquet and trains a fraud classifier on the archive. Every job is a
DataFrame plan (batch) or a Structured Streaming query over the same
expressions.
"""

from fraudlens.config import RuleSet, DEFAULT_RULES

__all__ = ["RuleSet", "DEFAULT_RULES"]
