"""Shop analytics on Spark: leaderboards, traffic, fraud, orders, payments and sales.

The analyses and jobs are in :mod:`shoptide.plans`; ``python -m shoptide --help`` lists them.
"""

__version__ = "0.2.0"
