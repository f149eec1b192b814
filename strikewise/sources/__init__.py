"""Sources and sinks for input tables, vendor CSV files and job outputs."""
