"""Directories and Parquet tables on the shared file system."""
