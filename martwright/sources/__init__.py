"""Input readers and utilities for creating tables, loading them and collecting statistics."""
