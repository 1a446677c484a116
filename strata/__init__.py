"""strata: layered commerce metrics and clinic tables on Spark.

Raw feeds are decoded and cleaned into detail tables, summarised in
event-time windows, joined with dimensions and rolled up into reports, in
batch and as Structured Streaming queries.
"""
