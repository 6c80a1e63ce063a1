"""Sources and sinks: delimited text, headered CSV and printed training logs."""
