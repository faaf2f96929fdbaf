"""Readers and writers for marketplace exports, CSV files, uploads and append-only tables."""
