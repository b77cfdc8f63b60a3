"""Profiling of the raw tables: dependencies, keys and normal forms."""
