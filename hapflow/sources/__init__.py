"""Readers for the project's inputs and writers for its text outputs."""
