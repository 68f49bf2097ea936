"""Readers for the raw inputs and writers for stored layers and reports."""
