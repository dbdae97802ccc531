"""JSON documents carried by the tables, parsed by field name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Union of the recorded details of all six games; every game has hash and float.
# roll is text (a number for dice, heads/tails for coin flip).
ROUND_RESULT_SCHEMA = (
    "hash string, float double, roll string, target double, condition string, choice string, "
    "reels array<string>, crashPoint double, position int, maxPos int, risk string, rows int, "
    "picks array<int>, safePicks int, hitMine boolean, mineCount int, gridSize int"
)

def parsed_in_list(text: Column) -> Column:
    """The text's JSON value as the only entry of a list; null if it does not parse.

    The parser stops at the end of a value, but inside a list text after it is
    an error.  Of a repeated key the last value counts once
    :func:`wagerlens.session.ensure_utc` has set the session up."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def is_object(parsed: Column, text: Column) -> Column:
    """True when ``text``, given with its :func:`parsed_in_list`, is one JSON object (white space around it allowed)."""
    return F.coalesce(parsed.isNotNull() & text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$")
                      & F.try_variant_get(parsed, "$[1]", "variant").isNull(), F.lit(False))


def is_missing(text: Column, parsed: Column, path: str) -> Column:
    """Whether a field, given as ``text``, is absent, null, false, empty or the number 0; the texts "0" and "false" are values."""
    kind = F.schema_of_variant(F.try_variant_get(parsed, path, "variant"))
    zero_or_false = (text == "false") | F.coalesce(text.try_cast("double") == F.lit(0.0), F.lit(False))
    return text.isNull() | (text == "") | F.when(zero_or_false, kind != "STRING").otherwise(F.lit(False))


def whole_number(text: Column) -> Column:
    """The integer a number stands for, also when it is written like 100.0 or 1e2; else null."""
    number = text.try_cast("double")
    return F.coalesce(text.try_cast("bigint"), F.when(number == F.floor(number), number.try_cast("bigint")))


def parse_round_result(result: Column) -> Column:
    return F.from_json(result, ROUND_RESULT_SCHEMA)


def config_int(config: Column, key: str) -> Column:
    """An integer setting of a game's JSON config (null when absent)."""
    return F.get_json_object(config, f"$.{key}").try_cast("int")
