"""Structured Streaming jobs.

Calls can arrive weeks late and call IDs never expire, so these jobs don't use watermarks to drop late rows.
Each job produces the same result regardless of micro-batch boundaries and restarts.
"""
