"""Read-only reports: audits of the log and its lookup tables, and summaries of the attempts."""
