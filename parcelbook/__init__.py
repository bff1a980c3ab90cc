"""parcelbook: land-register analytics on Spark.

Cleanses and loads the city register's CSV exports (deeds, mortgages, liens and
UCC filings), resolves each document to its newest version, flattens documents
with their lots, parties, references, code descriptions and parcel attributes,
and answers ownership, search, market and data-quality questions over them.
Everything is expressed with the DataFrame API so Catalyst plans it and Spark
distributes it.
"""

__version__ = "0.1.0"
