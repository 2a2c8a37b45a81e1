"""Readers and writers: crawl text and CSV, source tables and the graph store."""
