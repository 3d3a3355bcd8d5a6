"""Datasets for the sales dashboard."""
