"""shoplens: Spark jobs for e-commerce event analytics.

Summaries of an event log by country, category, product, user and time; typed
ingestion of landed CSV text; run records and run logs of summary jobs, with
run pairing, timing comparison and key-by-key reconciliation; incremental and
streaming variants of the summaries.
"""
