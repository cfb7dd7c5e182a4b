"""Sources and sinks: raw CSV, panel tables, JSON message topics and result tables."""
