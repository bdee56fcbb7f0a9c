"""Reading typed fields out of a dynamic JSON payload.

The payload is parsed once into a VARIANT and every field is a cheap binary
lookup afterwards, so the JSON text is tokenised a single time per row no
matter how many fields are extracted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine top-level payload keys that bronze types, in output order.
EVENT_FIELDS = (
    "event_id",
    "user_id",
    "session_id",
    "event_type",
    "event_timestamp",
    "country",
    "device",
    "product_id",
    "price",
)

# yyyy-MM-dd, then T or one space, then HH:mm:ss with an optional 1-6 digit fraction.
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# Optional minus, digits, then an optional point followed by digits.
_DECIMAL_TEXT = r"^(-?)([0-9]+)(\.([0-9]+))?\z"


def parse_payload(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; text that is not valid JSON gives NULL."""
    return F.try_parse_json(F.col(text) if isinstance(text, str) else text)


def json_field(payload: Column, name: str) -> Column:
    """A top-level field of a parsed payload as text.

    The key matches exactly (case-sensitive).  A missing key, a JSON null or a
    payload that is not an object gives NULL; a non-text value is rendered as
    its JSON text.
    """
    return F.try_variant_get(payload, f"$.{name}", "string")


def exact_json_field(text: Column, payload: Column, name: str, value: Column | None = None) -> Column:
    """Like :func:`json_field`, but a number keeps the digits it has in ``text``, the payload's JSON text.

    Parsed numbers lose trailing zeros, exponents and digits beyond the 38th.
    Only numbers that may have lost something are looked up in the text.  A
    nested key of the same name does not count, unless its number is equal.
    ``value`` is the :func:`json_field` if a column holds it already, which
    saves reading it from the payload several times.
    """
    value = json_field(payload, name) if value is None else value
    kind = F.schema_of_variant(F.try_variant_get(payload, f"$.{name}", "variant"))
    written = F.regexp_extract_all(text, F.lit(rf'(?<!\\)"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda number: number.try_cast("double") == value.try_cast("double"))
    # Numbers sort before ":", so that names and words are passed over cheaply.
    inexact = (value < ":") & kind.rlike("^(DECIMAL|DOUBLE|FLOAT)")
    return F.when(inexact, F.coalesce(F.get(same, F.lit(0)), value)).otherwise(value)


def try_event_timestamp(text: Column) -> Column:
    """ISO-8601 text without zone as TIMESTAMP_NTZ, NULL for anything else.

    Only ``yyyy-MM-dd[T ]HH:mm:ss[.f{1,6}]`` naming a real calendar time is
    accepted; the pattern check keeps Spark's lenient parser from accepting
    bare years, zone offsets or padded text.
    """
    iso = F.regexp_replace(text, "T", " ")
    return F.when(text.rlike(_TIMESTAMP_TEXT), iso.try_cast("timestamp_ntz"))


def try_price(text: Column, precision: int = 10, scale: int = 2) -> Column:
    """Plain decimal text rounded half away from zero to ``scale`` places.

    NULL when the text is not a plain decimal or the rounded value does not
    fit ``decimal(precision, scale)``.  Only the first ``scale + 1`` fraction
    digits decide a half-up rounding, so the text is normalised to those
    before the cast; that keeps arbitrarily long digit strings exact.
    """
    sign = F.regexp_extract(text, _DECIMAL_TEXT, 1)
    whole = F.regexp_replace(F.regexp_extract(text, _DECIMAL_TEXT, 2), "^0+", "")
    frac = F.regexp_extract(text, _DECIMAL_TEXT, 4)
    whole = F.when(whole == "", F.lit("0")).otherwise(whole)
    digits = F.substring(F.concat(frac, F.lit("0" * (scale + 1))), 1, scale + 1)
    normalised = F.concat(sign, whole, F.lit("."), digits)
    fits = F.length(whole) <= precision - scale + 1
    target = f"decimal({precision},{scale})"
    # Short text casts directly (the cast rounds half up and stays within 38 digits);
    # only very long digit strings need the normalised form.
    return F.when(
        text.rlike(_DECIMAL_TEXT),
        F.when(F.length(text) <= 30, text.try_cast(target)).when(fits, normalised.try_cast(target)),
    )


def to_event_date(ts: Column) -> Column:
    """Calendar date of a timestamp without zone."""
    return F.to_date(ts)
