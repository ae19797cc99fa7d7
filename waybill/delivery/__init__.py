"""Delivery analytics on the silver layer: breakdowns, trends, causes and impact of late orders.

As in the gold layer, dimension values are matched exactly, nulls form their own group, and an order
counts as late in a group if any of its lines in that group is late.
"""
