"""Chatterlake: Spark jobs that turn scraped social posts and comments into tables and reports."""

__version__ = "0.2.0"
