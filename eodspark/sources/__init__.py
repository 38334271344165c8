"""Readers and writers for price rows, price files, archives, announcements
and the typed tables the jobs keep."""
