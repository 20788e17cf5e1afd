"""Scheduled batch jobs. Each job reads and writes the tables of one namespace."""
