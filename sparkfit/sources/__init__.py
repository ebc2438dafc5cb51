"""Sources and sinks: input tables, raw CSV lines and versioned result tables."""
