"""End-to-end batch jobs that load, merge into, inspect and publish from the store."""
