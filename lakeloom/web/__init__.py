"""Web clickstream pipeline: event decoding, enrichment, delivery and traffic reports."""
