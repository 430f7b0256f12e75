"""Reusable DataFrame operators: latest version per key, label matching, upsert."""
