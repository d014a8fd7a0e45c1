"""Procurement analytics on Spark: spend reports, freight-cost models and invoice-risk checks."""

__version__ = "0.1.0"
