"""Column expressions for reporting weeks, timestamps, text and language detection."""
