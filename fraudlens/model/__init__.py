"""Fraud classifier on the transaction archive (Spark MLlib)."""
