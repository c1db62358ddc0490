"""Column expressions for JSON extraction, timestamps, string comparison, resource ids and measures."""
