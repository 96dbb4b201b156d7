"""Jobs as DataFrame plans: reports, views, analytics, data quality, place tree."""
