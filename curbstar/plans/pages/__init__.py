"""Tables for the dashboard's four pages."""
