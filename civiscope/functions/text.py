"""Text cleaning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    regexp_extract,
    regexp_replace,
    sha2,
    substring,
    when,
)

from civiscope.functions.columns import ColumnOrName, as_column

_PADDING_PATTERN = r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
_HH_MM_PATTERN = r"\A([01][0-9]|2[0-3]):([0-5][0-9])\z"
_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9_.-]{0,63}\z"


def trim_whitespace(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return regexp_replace(text, _PADDING_PATTERN, "")


def minute_of_day(text: ColumnOrName) -> Column:
    """Parse a strict ``HH:MM`` string as minutes since midnight. Return null for any other text."""
    hours, minutes = (
        regexp_extract(text, _HH_MM_PATTERN, group).try_cast("int") for group in (1, 2)
    )
    return hours * 60 + minutes


def safe_folder_name(text: ColumnOrName) -> Column:
    """Return a filesystem-safe name: keep safe IDs, and sanitise others and add a hash suffix.

    Device-supplied IDs may be very long or contain slashes, spaces or non-ASCII characters, so
    tables are partitioned by this name and store the original ID in a regular column.
    """
    text = as_column(text)
    sanitised_prefix = substring(regexp_replace(text, "[^A-Za-z0-9-]", ""), 1, 32)
    hashed_name = concat_ws("~", sanitised_prefix, substring(sha2(text, 256), 1, 32))
    return when(text.rlike(_SAFE_NAME_PATTERN), text).otherwise(hashed_name)
