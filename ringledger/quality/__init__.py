"""Data quality: source data profiling, rejection metrics and audits for issues that validation misses."""
