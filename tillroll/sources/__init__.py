"""Data I/O: schemas, input readers, output tables and scratch storage."""
