"""Readers and writers for input tables, collections, CSV exports, versions and scratch space."""
