"""Readers for input tables, text exports and zip archives, and storage for job results."""
