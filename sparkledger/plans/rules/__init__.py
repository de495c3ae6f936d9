"""Bulk adjustments: discounts, promotions, interest and bonuses."""
