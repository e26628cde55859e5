"""Readers, writers and the parsing of stored payloads and pages."""
