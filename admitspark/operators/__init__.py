"""Spark operators: cleaning, analyses, phases, requests, pages, extraction, integrity."""
