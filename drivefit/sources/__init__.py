"""Readers for raw metadata tables and the stored-table layer."""
