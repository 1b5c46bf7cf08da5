"""DataFrame operators of the crawl and of its reports."""
