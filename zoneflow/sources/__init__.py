"""Readers for pings, raw documents, areas and other site tables."""
