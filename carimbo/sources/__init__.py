"""Readers and writers for files, folders and tables on any file system that Spark can access."""
