"""Fit-out project reports: scenario costs and cash flow against the client budget."""
