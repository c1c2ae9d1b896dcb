"""Data sources and sinks: table directories, CSV files and web services."""
