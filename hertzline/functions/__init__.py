"""Column expressions for the timestamps, numbers, JSON and XML in station messages."""
