"""Readers for raw log lines, the typed log and the app dictionary."""
