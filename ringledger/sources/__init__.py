"""Readers and writers: JSON deliveries, the call store, and CSV and JSON exports."""
