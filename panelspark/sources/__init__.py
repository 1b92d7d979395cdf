"""Readers and writers of the panel's tables."""
