"""Text column expressions: code normalisation, masking of personal data and
gender standardisation.  All are built-in Spark expressions, so they stay in
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020 (blanks, tabs, line breaks and other controls)
# at either end of a code.  Spark's ``trim`` removes only blanks.
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+$"


def normalize_code(col: Column | str) -> Column:
    """Strip characters up to U+0020 at both ends, then upper-case.

    A null stays null.
    """
    return F.upper(F.regexp_replace(F.col(col) if isinstance(col, str) else col,
                                    _EDGE_CONTROLS, ""))


def is_blank_code(col: Column | str) -> Column:
    """True when the code is null or empty once edge controls are stripped."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (F.length(F.regexp_replace(c, _EDGE_CONTROLS, "")) == 0)


def mask_name(col: Column | str) -> Column:
    """Keep the first and last character and star the rest.

    Two characters give the first and one star; a longer name gives the first,
    one star per inner character and the last; shorter or null gives null.
    Lengths count Unicode code points.
    """
    c = F.col(col) if isinstance(col, str) else col
    n = F.length(c)
    return (F.when(n == 2, F.concat(F.substring(c, 1, 1), F.lit("*")))
            .when(n > 2, F.concat(F.substring(c, 1, 1),
                                  F.repeat(F.lit("*"), n - 2),
                                  F.substring(c, -1, 1))))


def mask_id_card(col: Column | str) -> Column:
    """Characters 1-6, eight stars, characters 15-18; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.substring(c, 1, 6), F.lit("********"), F.substring(c, 15, 4))


def mask_phone(col: Column | str) -> Column:
    """Characters 1-3, four stars, characters 8-11; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.substring(c, 1, 3), F.lit("****"), F.substring(c, 8, 4))


# Gender codes accepted by the clinic register, compared exactly.
MALE_CODES = ["1", "男", "male"]
FEMALE_CODES = ["2", "女", "female"]
MALE, FEMALE, OTHER_GENDER = "男", "女", "其他"


def standard_gender(col: Column | str) -> Column:
    """Map the register's gender codes to 男, 女 or 其他 (other, also null)."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(c.isin(MALE_CODES), F.lit(MALE))
            .when(c.isin(FEMALE_CODES), F.lit(FEMALE))
            .otherwise(F.lit(OTHER_GENDER)))


def typed_product_attrs(category_id: Column | str, price: Column | str) -> tuple[Column, Column]:
    """Typed category id and price from a text-valued product lookup.

    Category id: null or the text 'null' give null, else a long.  Price: null
    or empty give null; text that is not a number gives 0.
    """
    cat = F.col(category_id) if isinstance(category_id, str) else category_id
    pr = F.col(price) if isinstance(price, str) else price
    typed_cat = F.when(cat.isNull() | (cat == "null"), F.lit(None).cast("long")) \
        .otherwise(cat.try_cast("long"))
    typed_price = (F.when(pr.isNull() | (pr == ""), F.lit(None).cast("decimal(10,2)"))
                   .otherwise(F.coalesce(pr.try_cast("decimal(10,2)"),
                                         F.lit(0).cast("decimal(10,2)"))))
    return typed_cat, typed_price
