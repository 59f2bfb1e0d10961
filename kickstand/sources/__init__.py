"""Readers that parse landed files, responses and exports into typed, validated records."""
