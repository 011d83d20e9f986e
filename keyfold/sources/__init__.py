"""Readers of text folders and line tables, and writers of text exports."""
