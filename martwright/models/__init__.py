"""Models trained on and applied to data mart tables using Spark."""
