"""Candidate resume pipelines: ingestion, language detection and search table filtering."""
