"""Hit date text to an instant, under a declared list of formats.

Accepted forms, and nothing else (no trimming or guessing):

* ``EEE, dd MMM yyyy HH:mm:ss GMT`` with English abbreviations; the weekday is not checked
  against the date;
* ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or a ``+HH:MM`` / ``-HH:MM`` offset;
* ``yyyy-MM-dd HH:mm:ss``, read as UTC.

Every parse names its zone explicitly, so the result never depends on the session time zone.
Impossible calendar values give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day and month abbreviations accepted in RFC 1123 dates.
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

RFC1123_RE = r"^(?:%s), (\d{2} (?:%s) \d{4} \d{2}:\d{2}:\d{2}) GMT\z" % ("|".join(WEEKDAYS), "|".join(MONTHS))
ISO_OFFSET_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:Z|[+-]\d{2}:\d{2})\z"
ZONELESS_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_posted_at(text: Column) -> Column:
    """Instant of a hit's date text, or null when the text is in none of the accepted forms."""
    rfc = F.try_to_timestamp(
        F.concat(F.regexp_extract(text, RFC1123_RE, 1), F.lit(" +0000")),
        F.lit("dd MMM yyyy HH:mm:ss Z"),
    )
    iso = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    zoneless = F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return (
        F.when(text.rlike(RFC1123_RE), rfc)
        .when(text.rlike(ISO_OFFSET_RE), iso)
        .when(text.rlike(ZONELESS_RE), zoneless)
    )
