"""Production-scale test data: synthetic records, and fault injection into any table at known rates."""
