"""Column functions for web access logs: client addresses and URL hosts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A dotted IPv4 address: four parts of 1 to 3 ASCII digits, nothing else.
IPV4_TEXT = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"

# Host of a URL with a scheme: skip the scheme and any user info (up to the
# last '@' before the first '/', '?' or '#'), then stop at '/', '?', '#' or ':'.
URL_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)"


def ip_to_number(text: Column) -> Column:
    """Dotted IPv4 text to its 32-bit unsigned value as a long, NULL when invalid.

    ``1.2.3.4`` gives 16909060; ``1.2.3.256``, ``1.2.3``, ``-``, text with
    spaces and IPv6 give NULL.
    """
    parts = F.split(text, r"\.")
    octets = [F.get(parts, i).try_cast("long") for i in range(4)]
    in_range = octets[0] <= 255
    for o in octets[1:]:
        in_range = in_range & (o <= 255)
    value = (octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3])
    return F.when(text.rlike(IPV4_TEXT), F.when(in_range, value))


def url_host(url: Column) -> Column:
    """Host of a URL, case kept; NULL without a scheme or with an empty host."""
    host = F.regexp_extract(url, URL_HOST, 1)
    return F.when(host != "", host)
