"""Readers and writers: the table warehouse, vendor files, message topics and databases."""
