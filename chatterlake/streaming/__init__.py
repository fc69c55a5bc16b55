"""Structured Streaming versions of the loads and models, plus real-time comment activity monitors.

Scraped comments can arrive weeks late and must not be dropped, so no job sets a watermark; late rows update the
stored result instead. Every job resumes from its checkpoint without losing or duplicating rows.
"""
