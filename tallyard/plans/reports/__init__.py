"""Vendor, product and inventory reports.

Reports use the source tables without cleaning: duplicate rows and negative values are included, sums ignore nulls,
names are matched exactly, and null names form their own group.
"""
