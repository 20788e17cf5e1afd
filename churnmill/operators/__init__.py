"""Relational operators that keep tasks balanced when keys or groups are skewed."""
