"""Weekly meetings and calls per pair of employees."""
