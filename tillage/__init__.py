"""tillage: market and demand analytics for farm machinery on PySpark.

Raw sales, trade, price, production and land tables are refined into cleaned
(silver) and KPI (gold) layers, correlated with demand drivers, and forecast
as many series at once.  Every operator takes and returns DataFrames.
"""

__version__ = "0.1.0"
