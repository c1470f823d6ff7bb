"""Restartable jobs that read from paths, run operators and store the results."""
