"""tablecraft: transit, epidemic-panel and sale-record reports as Spark DataFrame jobs."""
