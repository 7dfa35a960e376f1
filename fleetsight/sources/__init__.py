"""Data sources and sinks: input directories, the log store and scratch space."""
