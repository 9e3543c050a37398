"""Server logs: record parsing, search, and analysis of requests and failures."""
