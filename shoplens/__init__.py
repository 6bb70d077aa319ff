"""shoplens: retail analytics and demand forecasting on Spark.

From order, product, inventory, promotion, web-traffic and store-ledger tables
it builds profit waterfalls, pricing and stock diagnostics, customer lifetime
value, conversion and channel statistics, what-if scenarios, and seasonal daily
forecasts with feature attributions. Every analysis is a lazy
``DataFrame -> DataFrame`` function; ``shoplens.queries`` binds them to a
folder of raw tables.
"""

__version__ = "0.1.0"
