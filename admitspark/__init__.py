"""Spark jobs for higher-education admissions data.

The package turns a course catalogue into page requests, extracts cut-off,
applicant and placement tables from fetched HTML pages, cleans them, answers
demand and placement questions over them, and signs and verifies exported
files.  Every job is a DataFrame transformation, so Catalyst plans it and the
work spreads over the cluster.

Sub-packages:

* ``functions``: column expressions (code padding, text stripping, URL
  parameters, grade parsing).
* ``sources``: table, CSV, catalogue-export and manifest readers and writers.
* ``operators``: cleaning, analysis, phase recovery, request planning and
  routing, page replay and HTML extraction, file integrity.
* ``streaming``: Structured Streaming versions of the ingestion jobs.
* ``plans``: named jobs over a folder of tables, and the end-to-end run.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
