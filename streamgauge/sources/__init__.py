"""Sources for messages and tables."""
