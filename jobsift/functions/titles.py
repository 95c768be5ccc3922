"""Title relevance rule for machine-learning searches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The search title for which analysis keeps only relevant job titles.
ML_SEARCH_TITLE = "machine learning"

# Relevant job titles contain, in any case: 'data', 'machine' + one non-word character + 'learn',
# or 'computer scientist'. A word character is a Unicode letter, digit or underscore.
ML_TITLE_PATTERN = r"(?iu)data|machine[^\p{L}\p{N}_]learn|computer scientist"

# Search title -> job-title pattern applied by the analysis; other searches keep every title.
TITLE_PATTERNS = {ML_SEARCH_TITLE: ML_TITLE_PATTERN}


def title_matches(jobtitle: Column, pattern: str = ML_TITLE_PATTERN) -> Column:
    """True when the title contains a match anywhere; null for a null title."""
    return jobtitle.rlike(pattern)


def relevance_for_search(search_title: Column, jobtitle: Column, patterns: dict[str, str] | None = None) -> Column:
    """Whether a posting found by ``search_title`` passes that search's title filter.

    Searches without a pattern keep every posting; with one, a null job title is dropped.
    """
    patterns = TITLE_PATTERNS if patterns is None else patterns
    expr = F.lit(True)
    for title, pattern in patterns.items():
        expr = F.when(search_title == title, F.coalesce(jobtitle.rlike(pattern), F.lit(False))).otherwise(expr)
    return expr
