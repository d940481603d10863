"""End-to-end jobs: warehouse load, daily task mart, backfill, status
updates and weight changes, plus the per-query entry points over a feed
folder."""
