"""Column expressions for names and contact details."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    length,
    regexp_replace,
    translate,
    trim,
    when,
)

from reelmart.functions._column import ColumnOrName

MIN_PHONE_DIGITS = 7


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Concatenate first and last name with a space, skipping nulls. Whitespace is not trimmed."""
    return concat_ws(" ", first_name, last_name)


def email_key(email: ColumnOrName) -> Column:
    """Normalize an email for matching: trim and lowercase A-Z. Return null if it has no '@'."""
    key = translate(trim(email), string.ascii_uppercase, string.ascii_lowercase)
    return when(key.contains("@"), key)


def phone_key(phone: ColumnOrName) -> Column:
    """Normalize a phone number to digits. Return null if it is too short to identify a person."""
    digits = regexp_replace(phone, "[^0-9]", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)
