"""Jobs over tables of fetched pages: extract records, plan the next fetches and audit a crawl.

Fetching is handled by an external tool, which reads the URL tables that these jobs write.
"""
