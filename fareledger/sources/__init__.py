"""I/O for source tables, landed CSV files, the warehouse and scratch storage."""
