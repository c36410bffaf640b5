"""vitrina: Spark jobs for vehicle-listing market data.

Stored advert pages and scraped items are extracted, cleansed and landed as a
daily bronze layer; an incrementally refreshed silver table keeps the current
state of every advert; gold reports summarise prices, sites and sellers; and
monitoring reports watch crawls and data quality.  Every job is a DataFrame
transformation that Catalyst plans; see README.md for the catalogue.
"""

__all__ = ["config"]
