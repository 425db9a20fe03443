"""Symbol normalisation shared by every join on ``symbol``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters stripped from both ends of a symbol: ASCII white space, Unicode separators
# and the zero-width characters U+200B, U+200C, U+200D, U+2060, U+FEFF. Written so the
# same pattern means the same in Java and RE2 (DuckDB) regular expressions.
_EDGE = r"[ \t\n\x0B\f\r\p{Z}\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}]"
EDGE_PATTERN = rf"^{_EDGE}+|{_EDGE}+$"
_EDGE_PATTERN = EDGE_PATTERN


def normalize_symbol(col: Column | str) -> Column:
    """Upper-cased symbol without surrounding white space or zero-width characters.

    Blank input gives NULL, so blank symbols drop out of joins and distinct lists.
    """
    c = F.col(col) if isinstance(col, str) else col
    cleaned = F.upper(F.regexp_replace(c, _EDGE_PATTERN, ""))
    return F.when(cleaned != "", cleaned)


def normalize_symbol_sql(expr: str) -> str:
    """DuckDB SQL of :func:`normalize_symbol` for expected-result queries."""
    return f"NULLIF(upper(regexp_replace({expr}, '{EDGE_PATTERN}', '', 'g')), '')"


def distinct_symbols(df: DataFrame, col: str = "symbol") -> DataFrame:
    """Distinct normalised symbols of a symbol list, NULL and blank dropped."""
    return (df.select(normalize_symbol(col).alias("symbol"))
            .where(F.col("symbol").isNotNull())
            .distinct())
