"""DataFrame -> DataFrame operators: filters, reports, ingestion steps, visits, rollups, recordings and repair."""
