"""DataFrame -> DataFrame building blocks of the crawl load and graph measures."""
