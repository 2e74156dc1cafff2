"""DataFrame operators: captures, text and terms, pages, JSON lines, ranks, reports, sketches."""
