"""Customer analytics: current records, RFM scores, cohort retention and identity resolution.

Order lines can be heavily skewed towards one customer. This package therefore reduces each customer's
lines with aggregates, which allow partial aggregation before the shuffle, and never with window functions.
"""
