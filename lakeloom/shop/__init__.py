"""Online shop: validation of landed CSV files, and daily KPIs from orders, items and products."""
