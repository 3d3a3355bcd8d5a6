"""Workforce reports: headcount, pay, performance and attrition."""
