"""Readable record text for audit traces.

Trace lines read ``[label]: KEY, RECORD`` where RECORD is the record's text
form, ``Purchase(id=..., name=..., price=..., currency=..., timestamp=...)``
or ``CorrelatePurchase(...)``; nulls print as ``null``.

Doubles print as the shortest decimal that reads back as the same double,
with at least one digit after the point, in scientific form (``1.0E7``) from
10^7 up or below 10^-3. Spark's double-to-text cast already has that layout;
on older JVMs it may carry more digits than needed, so such values are
re-rounded to the fewest digits that still read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_DIGITS = 17


def _sci(d: Column, digits: int) -> Column:
    return F.format_string(f"%.{digits - 1}e", d)


def _reads_back(text: Column, d: Column) -> Column:
    return F.coalesce(text.try_cast("double") == d, F.lit(False))


def _significant_digits(plain: Column) -> Column:
    mantissa = F.regexp_extract(plain, r"^-?([0-9.]+)", 1)
    digits = F.regexp_replace(F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), "^0+", ""), "0+$", "")
    return F.length(digits)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, keeping expression trees small."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _java_layout(sci: Column) -> Column:
    """Scientific text such as ``-1.2300e+05`` in the Java double layout."""
    pattern = r"^(-?)([0-9])\.?([0-9]*)e([-+][0-9]+)$"

    def parts(s: Column) -> Column:
        digits = F.regexp_replace(F.concat(F.regexp_extract(s, pattern, 2), F.regexp_extract(s, pattern, 3)), "0+$", "")
        return F.struct(
            F.regexp_extract(s, pattern, 1).alias("sign"),
            F.when(digits == "", F.lit("0")).otherwise(digits).alias("digits"),
            F.regexp_extract(s, pattern, 4).cast("int").alias("exp"),
        )

    def layout(p: Column) -> Column:
        digits, exp = p["digits"], p["exp"]
        whole = F.rpad(F.substring(digits, 1, exp + 1), exp + 1, "0")
        rest = F.substring(digits, exp + 2, _MAX_DIGITS + 1)
        fraction = F.when(rest == "", F.lit("0")).otherwise(rest)
        small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
        tail = F.substring(digits, 2, _MAX_DIGITS)
        scientific = F.concat(
            F.substring(digits, 1, 1),
            F.lit("."),
            F.when(tail == "", F.lit("0")).otherwise(tail),
            F.lit("E"),
            exp.cast("string"),
        )
        body = (
            F.when((exp >= 0) & (exp < 7), F.concat(whole, F.lit("."), fraction))
            .when((exp < 0) & (exp >= -3), small)
            .otherwise(scientific)
        )
        return F.concat(p["sign"], body)

    return _let(_let(sci, parts), layout)


def _fewest_digits(d: Column, lo: int, hi: int) -> Column:
    """Scientific text of ``d`` with the fewest digits in [lo, hi] that reads back.

    Reading back is monotone in the digit count, so this is a binary search:
    about four format-and-parse steps per value.
    """
    if lo == hi:
        return _sci(d, lo)
    mid = (lo + hi) // 2
    return F.when(_reads_back(_sci(d, mid), d), _fewest_digits(d, lo, mid)).otherwise(
        _fewest_digits(d, mid + 1, hi)
    )


def double_text(d: Column) -> Column:
    """Shortest round-trip text of a double in the Java layout; null stays null."""

    def choose(x: Column) -> Column:
        plain = x.cast("string")
        n = _significant_digits(plain)
        # The cast is trusted when it has at most 16 digits and one digit fewer
        # does not read back; otherwise the digits are searched afresh.
        one_fewer_reads_back = F.lit(False)
        for k in range(2, _MAX_DIGITS):
            one_fewer_reads_back = F.when(n == k, _reads_back(_sci(x, k - 1), x)).otherwise(one_fewer_reads_back)
        recompute = (n >= _MAX_DIGITS) | one_fewer_reads_back
        return F.when(recompute, _java_layout(_fewest_digits(x, 1, _MAX_DIGITS))).otherwise(plain)

    return _let(d, choose)


def purchase_text(p: Column) -> Column:
    """``Purchase(id=..., name=..., price=..., currency=..., timestamp=...)`` of a purchase struct."""
    return F.format_string(
        "Purchase(id=%s, name=%s, price=%s, currency=%s, timestamp=%s)",
        p.getField("id"),
        p.getField("name"),
        double_text(p.getField("price")),
        p.getField("currency"),
        p.getField("timestamp").cast("string"),
    )


def correlated_text(first: Column, second: Column, total: Column, purchases: Column) -> Column:
    """``CorrelatePurchase(...)`` text of a correlation record; purchases as ``[P1, P2]``."""
    items = F.array_join(F.transform(purchases, purchase_text), ", ", "null")
    return F.format_string(
        "CorrelatePurchase(firstPurchaseDateTime=%s, secondPurchaseDateTime=%s, totalPrice=%s, purchases=[%s])",
        first.cast("string"),
        second.cast("string"),
        double_text(total),
        items,
    )


def trace_line(label: Column | str, key: Column, text: Column) -> Column:
    """``[label]: KEY, TEXT``; a null key or text prints as ``null``."""
    label_col = F.lit(label) if isinstance(label, str) else label
    return F.format_string("[%s]: %s, %s", label_col, key, text)
