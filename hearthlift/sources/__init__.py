"""Sources and sinks: catalog tables, delimited text, CSV exports and tables that support upserts."""
