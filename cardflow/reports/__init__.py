"""Reports on accounts, merchants, data quality and the effects of the credit policy."""
