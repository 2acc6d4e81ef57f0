"""I/O for input tables, HTML files, exports, persisted tables and scratch space."""
