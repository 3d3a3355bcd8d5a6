"""Models for employee attrition, repeat purchases, demand forecasting and customer segmentation.

Predictive models train only on data from before their cut-off date. Actual outcomes are returned
with the scores, so each model can be evaluated against the baseline it is meant to replace.
"""
