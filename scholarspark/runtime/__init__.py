"""Shared Spark runtime utilities for sessions, file access, scratch tables and driver-side records."""
