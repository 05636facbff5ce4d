"""Column expressions over registry text: IDs, dates, money, names and labels.

Every function takes and returns ``Column``s built from built-in Spark
functions, so they stay inside whole-stage code generation.
"""

from registry_engine.functions.dates import parse_registry_date, registry_year
from registry_engine.functions.ids import expected_check_digits, formatted_id, full_id
from registry_engine.functions.numbers import parse_capital
from registry_engine.functions.text import (
    code_label,
    has_text,
    has_visible_char,
    label_code,
    name_matches,
    phone,
    strip_blanks,
)

__all__ = [
    "code_label",
    "expected_check_digits",
    "formatted_id",
    "full_id",
    "has_text",
    "has_visible_char",
    "label_code",
    "name_matches",
    "parse_capital",
    "parse_registry_date",
    "phone",
    "registry_year",
    "strip_blanks",
]
