"""Spark ETL that builds analysis-ready tables from a semi-structured film scrape, a film catalog and a vote log."""

import logging

logging.getLogger(__name__).addHandler(logging.NullHandler())
