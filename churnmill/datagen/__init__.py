"""Synthetic retail tables of any size, for load testing and for running jobs without real customer data.

Each generator builds a Spark plan whose random values are derived from a seed and row keys, so the same
seed produces the same rows on any cluster.
"""
