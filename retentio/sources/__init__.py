"""Readers and writers: input tables, landed files, snapshot sinks, versioned tables."""
