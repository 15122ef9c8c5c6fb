"""DataFrame-to-DataFrame operators: decoding, windows, rules, alert queries."""
