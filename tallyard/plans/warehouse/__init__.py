"""Warehouse jobs for loading, copying, profiling and querying tables."""
