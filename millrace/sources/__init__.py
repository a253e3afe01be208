"""Data sources and sinks: input tables, files, logs and output tables."""
