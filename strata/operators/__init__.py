"""DataFrame operators: validation, deduplication, running aggregates, trade
and product summaries, funnels, clinic facts and summaries."""
