"""Order-fulfilment tables and analytics on PySpark.

CSV exports of order lines are loaded into a bronze table, cleaned into silver and aggregated into
gold (``waybill.plans``). The other packages validate, maintain, stream into and analyse those tables.
"""
