"""Predict an invoice's freight cost from its quantity and dollar amount."""
