"""Readers for warehouse tables, boundary layers and text extracts."""
