"""Report tables for the dashboard pages and the field teams' work lists.

Reports take *facts*: rows with a ``request_count`` and the model's attribute names. These can be
individual reports (``models.facts``), a denormalized stored model (``models.dashboard``) or any
pre-aggregated table that still has the attributes a report groups by.
"""
