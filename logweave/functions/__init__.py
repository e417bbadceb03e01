"""Column expressions: time parsing, addresses and hosts, text tokens, JSON fields, time buckets."""
