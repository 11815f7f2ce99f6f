"""I/O for named tables, CSV files and the shared scratch directory."""
