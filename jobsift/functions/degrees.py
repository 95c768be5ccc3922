"""Degree evidence and the degree label of a page, from its text nodes.

A node is evidence for a level when it contains a whole word matching the level's pattern,
ignoring case. A whole word is neither preceded nor followed by a Unicode letter, digit or
underscore; a node's edge is a boundary. The boundaries are spelled out as character classes
rather than ``\\b``, whose meaning for non-ASCII letters differs between regex engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_word(body: str) -> str:
    """Case-insensitive pattern for ``body`` as a whole word."""
    return rf"(?iu)(?:^|[^\p{{L}}\p{{N}}_])(?:{body})(?:$|[^\p{{L}}\p{{N}}_])"


# Degree-level word patterns: p.h.d, m.s, and degree / bachelors / b.s (each dot optional).
PHD_WORD = r"p\.?h\.?d"
MS_WORD = r"m\.?s"
UNDERGRAD_WORD = r"degree|bachelors|b\.?s"

EVIDENCE_PATTERNS = {
    "undergrad": whole_word(UNDERGRAD_WORD),
    "ms": whole_word(MS_WORD),
    "phd": whole_word(PHD_WORD),
}


# Common spellings that are no evidence under the rules above: level and word pattern of each.
IGNORED_FORMS = {
    "master's": ("ms", "master['’]s"),
    "msc": ("ms", "msc"),
    "phds": ("phd", "phds"),
    "ph. d": ("phd", r"ph\. d"),
    "bachelor's": ("undergrad", "bachelor['’]s"),
}


def _matches(pattern: str):
    return lambda node: node.rlike(pattern)


def evidence(nodes: Column, patterns: dict[str, str] | None = None) -> Column:
    """struct(undergrad, ms, phd): the nodes matching each level, in document order."""
    patterns = patterns or EVIDENCE_PATTERNS
    return F.struct(
        *[F.filter(nodes, _matches(p)).alias(level) for level, p in patterns.items()]
    )


def labels_with_forms(nodes: Column, forms: dict[str, tuple[str, str]] | None = None) -> Column:
    """Array of struct(form, label, new_label): the ``forms`` in a page's nodes, its label, and what each would make of it."""
    forms = IGNORED_FORMS if forms is None else forms
    flags = F.struct(*[F.exists(nodes, _matches(p)).alias(level) for level, p in EVIDENCE_PATTERNS.items()])

    def judged(found: Column) -> Column:
        known = {level: found[level] for level in EVIDENCE_PATTERNS}
        judged_forms = [
            F.when(
                F.exists(nodes, _matches(whole_word(pattern))),
                F.struct(
                    F.lit(form).alias("form"),
                    label_from_flags(**known).alias("label"),
                    label_from_flags(**{**known, level: F.lit(True)}).alias("new_label"),
                ),
            )
            for form, (level, pattern) in forms.items()
        ]
        return F.array_compact(F.array(*judged_forms))

    return F.flatten(F.transform(F.array(flags), judged))


def label_from_flags(undergrad: Column, ms: Column, phd: Column) -> Column:
    """ms and phd -> 'ms/phd'; else ms -> 'ms'; else phd -> 'phd'; else undergrad; else unknown."""
    return (
        F.when(ms & phd, F.lit("ms/phd"))
        .when(ms, F.lit("ms"))
        .when(phd, F.lit("phd"))
        .when(undergrad, F.lit("undergrad"))
        .otherwise(F.lit("unknown"))
    )


def classify_nodes(nodes: Column, patterns: dict[str, str] | None = None) -> Column:
    """Degree label of a page from its decoded text nodes; null nodes give null."""
    patterns = patterns or EVIDENCE_PATTERNS
    flags = {level: F.exists(nodes, _matches(p)) for level, p in patterns.items()}
    return F.when(nodes.isNotNull(), label_from_flags(flags["undergrad"], flags["ms"], flags["phd"]))
