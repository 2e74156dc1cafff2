"""Jobs: daily term counts, ingest and landing, warehouse loads, and ready-to-run jobs per report."""
