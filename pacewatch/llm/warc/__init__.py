"""Web archives (WARC, ISO 28500) as a Spark data source.

``pages.write_pages`` archives a table of pages and ``pages.read_pages`` reads it back.
``source.read_warc`` reads the records of any archive.
"""
