"""Reusable DataFrame operators over the loan extracts."""
