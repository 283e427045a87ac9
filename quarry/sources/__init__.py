"""Sources and sinks: warehouse tables, delimited text, numbered lines, ZIP archives, landing folders."""
