"""Data sources and sinks: input tables, stored tables, namespaces and scratch space."""
