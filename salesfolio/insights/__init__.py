"""Analytics that supplement the report, for sales, purchasing and credit staff."""
