"""DataFrame -> DataFrame operators: marts, checks, loads, crawl extraction, indexing, retrieval."""
