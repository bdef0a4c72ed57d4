"""Values of the ``status`` column, which records whether a URL or manifest entry resolved to a valid image."""

from pyspark.sql import Column
from pyspark.sql.functions import col

OK = "ok"
NOT_FOUND = "not_found"
NO_RESPONSE = "no_response"
NO_FILE = "no_file"
BAD_IMAGE = "bad_image"
BAD_LABEL = "bad_label"

# Values of the ``cause`` column, which gives the specific reason a URL did not resolve to a valid image.
BAD_LINK = "bad_link"
HTTP_ERROR = "http_error"
TIMEOUT = "timeout"
TLS_ERROR = "tls_error"
CONNECTION_ERROR = "connection_error"
EMPTY_BODY = "empty_body"
NOT_A_PICTURE = "not_a_picture"
BROKEN_PICTURE = "broken_picture"


def is_ok() -> Column:
    """Check whether the row's ``status`` is ``ok``."""
    return col("status") == OK
