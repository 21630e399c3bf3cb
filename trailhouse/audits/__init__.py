"""Audits of the raw files, activity and gear feeds, star schema and refresh runs."""
