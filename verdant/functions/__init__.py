"""Column expressions built from Spark's native functions.

Every function here returns a ``Column``; nothing runs Python per row, so the
expressions stay inside whole-stage code generation.
"""

from verdant.functions.columns import (
    argmax_position,
    coerced_literal,
    has_word,
    numeric_text,
    word_count,
)

__all__ = [
    "argmax_position",
    "coerced_literal",
    "has_word",
    "numeric_text",
    "word_count",
]
