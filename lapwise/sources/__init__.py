"""Readers for the input tables, landed JSON payloads and folders of CSV tables."""
