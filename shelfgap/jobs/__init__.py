"""Batch jobs that compose operators and write results to a caller-specified directory."""
