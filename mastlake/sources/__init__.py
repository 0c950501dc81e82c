"""Data sources and storage: files, topics, staging and persisted tables."""
