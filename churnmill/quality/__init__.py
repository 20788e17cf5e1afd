"""Validation, integrity checks and profiling for raw tables and feature tables."""
