"""DataFrame operators of the sales job: cleaning, enrichment, measures, KPIs and quality checks."""
