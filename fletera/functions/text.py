"""Text and money column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the legacy warehouse treats as "numeric" when it strips a trailing one from
# material descriptions: the ten digits, the two signs, the two separators and
# the dollar sign.
NUMERIC_SUFFIX_CHARS = ["0", "1", "2", "3", "4", "5", "6", "7", "8", "9", "+", "-", ".", ",", "$"]

# Longest text a normalized column accepts, and the one narrower column.
TEXT_LIMIT = 255
MATERIAL_CODE_LIMIT = 100


def strip_numeric_suffix(text: Column | str) -> Column:
    """Drop exactly one trailing numeric character; any space before it stays.

    'Correa 7' becomes 'Correa ', 'Filtro12' becomes 'Filtro1'; null stays null.
    Lengths count Unicode characters.
    """
    t = F.col(text) if isinstance(text, str) else text
    n = F.char_length(t)
    last = F.substring(t, -1, 1)
    return F.when(
        (n > 0) & last.isin(NUMERIC_SUFFIX_CHARS), F.substring(t, F.lit(1), n - F.lit(1))
    ).otherwise(t)


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """Exact decimal quantity x price, a null product counting as 0."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return F.coalesce(q.cast("decimal(18,0)") * p, F.lit(0).cast("decimal(18,2)"))
