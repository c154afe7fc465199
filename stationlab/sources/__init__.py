"""Data I/O: explicit schemas, delimited text, report files and versioned tables."""
