"""Whole-stage codegen workaround that keeps wide projections fast."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def isolate_codegen(expression: Column) -> Column:
    """Return an equivalent expression that Spark evaluates in a separate generated method.

    Spark inlines a stage's projections into one Java method, and the JVM does not JIT-compile
    methods larger than 8,000 bytes. Cleaning every field exceeds that limit and runs several times
    slower. Referencing the expression twice triggers subexpression elimination, which extracts it
    into its own method and evaluates it once.
    """
    return F.coalesce(expression, expression)
