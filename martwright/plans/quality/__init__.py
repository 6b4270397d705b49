"""Data quality checks and profiling for the inputs, to run before the marts are built."""
