"""Jobs that wire operators to storage: ingestion, the staged refresh and incremental merges."""
