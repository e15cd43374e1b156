"""The first hashtag of a post body."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A '#' at the start of the text, or right after ASCII white space (tab to
# carriage return, space) or ASCII punctuation other than '/', followed by one
# or more Unicode letters, ASCII digits, hyphens or underscores.  The classes
# are spelled out as ranges so that Java and RE2 engines read them the same way.
HASHTAG_PATTERN = r"(?:^|[\x09-\x0D\x20-\x2E\x3A-\x40\x5B-\x60\x7B-\x7E])#([\p{L}0-9_-]+)"


def first_hashtag(body: Column) -> Column:
    """The leftmost hashtag of ``body`` without its '#', case kept; NULL when there is none."""
    return F.nullif(F.regexp_extract(body, HASHTAG_PATTERN, 1), F.lit(""))
