"""Readers for registry tables and landed files."""
