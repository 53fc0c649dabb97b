"""Data quality reports: issues in the source data and the impact that cleaning and enrichment would have."""
