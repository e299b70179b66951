"""DataFrame operators: parsing, routing, conflation, book, valuation, counters."""
