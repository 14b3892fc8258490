"""Readers and writers for input tables, CSV captures and exports, and incremental tables."""
