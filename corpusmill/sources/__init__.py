"""Readers that turn staged datasets, archives, pages, API responses and feeds into text rows."""
