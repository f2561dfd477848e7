"""Column expressions for time buckets, client keys, delivery metrics and payload formats."""
