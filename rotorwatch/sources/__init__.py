"""Readers and writers: raw logs, uploads, stored tables, text files and databases."""
