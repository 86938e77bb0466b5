"""Readers, writers and working directory management for jobs."""
