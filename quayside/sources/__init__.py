"""Readers: warehouse tables, landed API pages, landed files and stored SQL."""
