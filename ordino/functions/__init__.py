"""Column expressions shared by readers and operators. All run inside the JVM."""

from ordino.functions.text import (
    blank_trim,
    first_char,
    last_char,
    letter_words,
    whitespace_tokens,
)
from ordino.functions.hashing import md5_priority, string_hash31

__all__ = [
    "blank_trim",
    "first_char",
    "last_char",
    "letter_words",
    "whitespace_tokens",
    "md5_priority",
    "string_hash31",
]
