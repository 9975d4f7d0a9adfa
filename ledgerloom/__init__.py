"""ledgerloom: an ERP and demand-planning warehouse built on Spark DataFrames.

Raw extracts (materials, stock, valuation, purchasing, quality inspection and
demand planning) land as string tables.  The package cleans them into typed,
deduplicated tables, builds a star schema of dimensions and facts, checks data
quality and computes forecast KPIs.  Every step is a DataFrame function, so
Catalyst plans, prunes and distributes the work.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
