"""pagepulse: Spark jobs over a feed of wiki page-creation events.

The library decodes and cleans the raw feed, maintains de-duplicated event
and lookup tables, computes the hourly reports (pages per domain, bot
activity, most active users) and answers on-demand lookups.  Every job is a
DataFrame plan built from Spark built-ins; see README.md for the catalogue.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
