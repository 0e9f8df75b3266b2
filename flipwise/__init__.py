"""flipwise: property-market analytics and budgeted purchase selection on Spark.

The package enriches scraped listings and purchase candidates with geocoded
addresses, encodes location features, fits price and days-to-sell models,
scores candidates, picks the purchase set with the highest profit per day
under a budget, and produces market and cash-flow report tables.  Every job is
a Spark DataFrame plan; see README.md for the module map.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
