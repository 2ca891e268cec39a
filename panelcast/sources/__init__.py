"""I/O for typed tables, raw CSV files, stored tables and shared folders."""
