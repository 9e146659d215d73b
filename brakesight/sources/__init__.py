"""Readers for the fleet's tables and CSV uploads, and storage for job output."""
