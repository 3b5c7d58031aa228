"""Regression models on integer columns: fitting, cross-validation, scoring and saving."""
