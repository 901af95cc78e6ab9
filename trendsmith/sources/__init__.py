"""Readers with declared schemas, and writers of the stored tables."""
