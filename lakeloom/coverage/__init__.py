"""Mobile network coverage: windowed aggregations over a stream of phone readings."""
