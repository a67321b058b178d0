"""Column expressions for parsing ids from text and formatting values for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff"
_MIN_ROUNDING_TIE = 0.00005


def parse_id(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; null on invalid input or overflow."""
    return F.when(~text.rlike("[^0-9+-]"), text.try_cast("bigint"))


def parse_id_list(text: Column) -> Column:
    """Parse comma-separated ids into an array, which is null or contains null if any is invalid.

    Casting tolerates whitespace and control characters, so these are rejected first. Unlike a
    repeated regex group, searching for one invalid character stays cheap on lines of any length.
    """
    return F.when(
        ~text.rlike("[^0-9+,-]"), F.split(text, ",").try_cast("array<bigint>")
    )


def has_null_id(ids: Column) -> Column:
    """Check whether an array of ids is null or contains a null.

    ``array_contains`` returns null for an absent value in exactly these cases and, unlike
    ``exists``, supports code generation.
    """
    return F.array_contains(F.array_remove(ids, 0), 0).isNull()


def escape_leading_bom(line_col: str) -> Column:
    """Escape a leading byte order mark (BOM) by doubling it before writing to a text file.

    Readers strip a BOM at the start of a file. Doubling it ensures that the line is validated the
    same way regardless of its position in the file.
    """
    text = F.col(line_col)
    bom = F.lit(_BYTE_ORDER_MARK)
    return (
        F.when(text.startswith(bom), F.concat(bom, text))
        .otherwise(text)
        .alias(line_col)
    )


def join_fields(separator: str, *col_names: str) -> Column:
    """Concatenate string columns with ``separator``, treating nulls as empty fields."""
    return F.concat_ws(separator, *(F.coalesce(name, F.lit("")) for name in col_names))


def name_city() -> Column:
    """Format a profile row as ``name:city``."""
    return join_fields(":", "name", "city").alias("name_city")


def address() -> Column:
    """Format a profile's address as ``street,city,state``."""
    return join_fields(",", "street", "city", "state").alias("address")


def has_known_state() -> Column:
    """Check whether a profile's state is neither null nor empty."""
    return F.col("state").isNotNull() & (F.col("state") != "")


def pair_key() -> Column:
    """Build the ``user_a,user_b`` key that starts each line of a pair report."""
    return F.concat_ws(",", "user_a", "user_b")


def format_ids(ids_col: str, separator: str) -> Column:
    """Format an id array as a delimited string, keeping the column name; empty if it has no ids."""
    return F.array_join(F.col(ids_col).cast("array<string>"), separator).alias(ids_col)


def wrap_in_brackets(text: Column) -> Column:
    """Return ``[text]``, or ``[]`` if ``text`` is null."""
    return F.concat_ws("", F.lit("["), text, F.lit("]"))


def format_profiles(profiles_col: str = "profiles") -> Column:
    """Format an array of profile structs as ``[name:city,name:city]``, keeping the column name."""
    labels = F.transform(
        profiles_col,
        lambda x: F.concat_ws(
            ":", F.nvl(x["name"], F.lit("")), F.nvl(x["city"], F.lit(""))
        ),
    )
    return wrap_in_brackets(F.array_join(labels, ",")).alias(profiles_col)


def four_decimals(value: Column) -> Column:
    """Format a double's exact value to four decimals, half to even, without thousands separators.

    The double nearest to 0.00005 is slightly above the rounding tie. It is the only value that
    Java's formatter mistakes for an exact tie, so it is rounded before formatting.
    """
    adjusted = F.when(F.abs(value) == _MIN_ROUNDING_TIE, value * 2).otherwise(value)
    return F.call_function("format_number", adjusted, F.lit("#0.0000"))
