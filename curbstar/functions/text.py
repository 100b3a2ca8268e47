"""Column expressions for standardising free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbstar.schema import BLANK_VALUES, NULL_TOKENS

# Spark's trim removes only ASCII spaces. Exports also pad with tabs, line breaks, non-breaking
# spaces and ideographic spaces (U+3000, the highest whitespace code point in Unicode).
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def nullify_null_tokens(text: Column) -> Column:
    """Replace null tokens such as ``N/A`` with null, matching on the whole untrimmed value."""
    return F.when(~text.isin(*NULL_TOKENS), text)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_unpadded(text: Column) -> Column:
    """Check whether text starts and ends with visible ASCII, a cheap way to skip :func:`strip`."""
    last_byte = F.substring(text.cast("binary"), -1, 1)
    return text.between("!", "~") & last_byte.between(b"!", b"~")


def standardize_text(text: Column) -> Column:
    """Strip whitespace and replace missing-value markers with null, preserving case."""
    return (
        F.when(text.isin(*NULL_TOKENS), None)
        .when(is_unpadded(text), text)
        .when(~strip(text).isin(*BLANK_VALUES), strip(text))
    )


def extract_zip5(text: Column) -> Column:
    """Extract the first five consecutive digits as a string to preserve leading zeros."""
    return F.regexp_substr(text, F.lit(r"\d{5}"))
