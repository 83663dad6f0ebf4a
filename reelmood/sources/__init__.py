"""Readers and writers for input tables, corpus text files, output directories and saved models."""
