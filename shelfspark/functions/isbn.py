"""ISBN and control-number extraction from MARC subfields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading ISBN-like token: 9 to 12 digits, then a digit, 'X' or a literal '|'.
# No checksum; hyphens and lower-case 'x' do not match.
ISBN_PATTERN = "^[0-9]{9,12}[0-9|X]"

# First run of ASCII digits of a control-number field.
DIGIT_RUN = "[0-9]+"


def leading_isbn(content: Column) -> Column:
    """The leading ISBN match of a 020 $a subfield, null when none."""
    return F.regexp_substr(content, F.lit(ISBN_PATTERN))


def control_number(content: Column) -> Column:
    """First digit run of a 001 field, leading zeros kept; '' when none or null."""
    return F.coalesce(F.regexp_substr(content, F.lit(DIGIT_RUN)), F.lit(""))


def control_number_key(number: Column) -> Column:
    """Control number without leading zeros; null when empty or all zeros."""
    stripped = F.regexp_replace(number, "^0+", "")
    return F.when(stripped != "", stripped)
