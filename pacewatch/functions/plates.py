"""Number plate helpers for reporting. Enforcement compares plates as exact strings."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_replace, translate, when

from pacewatch.functions.values import ColumnOrName, to_column, has_text
from pacewatch.schemas import UNREAD_PLATE

_FULL_WIDTH_SHIFT = ord("\N{FULLWIDTH DIGIT ZERO}") - ord("0")
_HALF_WIDTH_CHARS = string.ascii_letters + string.digits
_FULL_WIDTH_CHARS = "".join(
    chr(ord(character) + _FULL_WIDTH_SHIFT) for character in _HALF_WIDTH_CHARS
)


def is_readable_plate(plate: ColumnOrName) -> Column:
    """Check that a plate is not null, empty or the ``UNREAD_PLATE`` placeholder."""
    return has_text(plate) & (to_column(plate) != UNREAD_PLATE)


def plain_form(plate: ColumnOrName) -> Column:
    """Normalise a plate to uppercase half-width Latin letters and digits, dropping the rest."""
    # translate is slow, so apply it only to the few plates that may need it.
    translated = when(
        to_column(plate).rlike("[^A-Z0-9 -]"),
        translate(
            plate, _HALF_WIDTH_CHARS + _FULL_WIDTH_CHARS, _HALF_WIDTH_CHARS.upper() * 2
        ),
    )
    return regexp_replace(coalesce(translated, plate), "[^A-Z0-9]+", "")
