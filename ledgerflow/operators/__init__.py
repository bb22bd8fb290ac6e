"""Operators built from DataFrame joins and aggregates: the star join in batch and streaming form, size-checked broadcast, and line numbering of text files."""
