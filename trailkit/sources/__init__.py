"""Typed readers and table sinks."""
