"""Labels and code formatting used by the order context report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed labels of the report: a poll without an error code is counted under
# NO_ERROR_LABEL; an order without a known connectivity status gets UNKNOWN.
NO_ERROR_LABEL = "WITHOUT_ERR"
UNKNOWN_STATUS = "UNKNOWN"

# The error codes the platform emits, in the order of the fixed report columns.
KNOWN_ERROR_CODES = ["TIMEOUT", "DNS_FAILURE", "CONN_RESET", "TLS_HANDSHAKE", "HTTP_ERROR"]

# The two canonical connectivity states.
ONLINE = "ONLINE"
OFFLINE = "OFFLINE"


def fill_label(c: Column | str, label: str) -> Column:
    """Replace NULL in one column with a fixed label."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(label))


def code_text(c: Column | str) -> Column:
    """An integer code as plain decimal text (200, never 200.0)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("long").cast("string")
