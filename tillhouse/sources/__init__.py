"""I/O for raw input files, CSV exports, persisted tables and shared scratch storage."""
