"""Readers of landed tables and parsers of landed API payloads."""
