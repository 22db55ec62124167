"""Affiliate tool performance reports as Spark DataFrame operators.

Impressions, clicks, sales lines and publisher earnings are reduced to one daily
fact per (day, programme, publisher, tool), labelled with dimension names,
rolled up into retail weeks with programme totals and shares, refreshed over
trailing windows, and checked for reconciliation, coverage and skew.
"""

__version__ = "0.1.0"
