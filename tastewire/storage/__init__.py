"""Folders, tables, versioned datasets and scratch space on any Hadoop-compatible file system."""
