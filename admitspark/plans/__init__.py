"""Named jobs over a folder of admissions tables, and the end-to-end run."""
