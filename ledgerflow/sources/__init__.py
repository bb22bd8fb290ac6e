"""Endpoints: tables by path or catalog name, message topics and search indexes, with the storage format as configuration."""
