"""Sources and sinks: declared-schema table reads, CSV extracts, writers."""
