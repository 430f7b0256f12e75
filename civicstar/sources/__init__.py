"""Readers and writers: landed tables, feed pages, lake, raw staging and warehouse."""
