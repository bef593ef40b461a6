"""Readers and writers: tables, text, reports, archives, document collections."""
