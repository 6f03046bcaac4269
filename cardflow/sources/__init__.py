"""Data sources and sinks: files, message topics and table stores."""
