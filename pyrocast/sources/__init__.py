"""Readers and writers for detection tables, export files and model bundles."""
