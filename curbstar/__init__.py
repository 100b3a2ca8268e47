"""Spark jobs that build a data warehouse and analytics from residents' reports of dumped waste."""
