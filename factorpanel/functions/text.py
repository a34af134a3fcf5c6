"""Text column expressions.

Cleaning runs as a chain of JVM regular expressions; only HTML character
references are decoded in Python (an Arrow-batched pandas UDF over the
standard library's full HTML5 table), because Spark has no built-in decoder.
Java patterns carry ``(?U)`` so ``\\s``, ``\\w`` and ``\\d`` are Unicode-aware
and ``(?d)`` so ``.`` excludes only the newline.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from factorpanel.config import BOILERPLATE_PATTERNS


@F.pandas_udf(StringType())
def html_unescape(s: pd.Series) -> pd.Series:
    """Decodes named, decimal and hex character references once."""
    return s.map(lambda v: html.unescape(v) if isinstance(v, str) else v)


def boilerplate_regex(patterns=BOILERPLATE_PATTERNS) -> str:
    return "(?iUd)" + "|".join(patterns)


def clean_text(raw: Column, max_chars: int = 6000) -> Column:
    """Decode entities; tags, then boilerplate, then every character that is neither
    an ASCII letter nor white space become a space; lower-case; collapse white
    space; trim; keep the first ``max_chars`` characters."""
    text = html_unescape(raw)
    text = F.regexp_replace(text, r"<[^>]+>", " ")
    text = F.regexp_replace(text, boilerplate_regex(), " ")
    text = F.regexp_replace(text, r"(?U)[^a-zA-Z\s]", " ")
    text = F.lower(text)
    text = F.regexp_replace(text, r"(?U)\s+", " ")
    text = F.regexp_replace(text, r"^ | $", "")
    return F.substring(text, 1, max_chars)


def strip_ws(c: Column) -> Column:
    """Removes leading and trailing Unicode white space (``trim`` removes only spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
