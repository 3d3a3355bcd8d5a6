"""Retail pricing analysis: data cleaning, margins, product tiers and discount impact."""
