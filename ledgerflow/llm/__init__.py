"""Preparation of training text at scale: scoring, copy removal, mixing,
sharding, packing, search and token accounting over a documents table."""
