"""Fields of JSON text whose schema nobody declared, with the kind each value has."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: A number in JSON text that is valid, reached by stepping over all that is no number, whole strings included.
_NUMBER = r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def keep_last_of_repeated_fields(spark: SparkSession) -> None:
    """An object that names a field twice is valid; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_object(text: Column | str) -> Column:
    """The fields of a text that is exactly one JSON object, as a map of variants; null for any other text.

    Spark's parser stops at the end of the first value. So the text is put into an array
    before a mark that only follows it if nothing else comes after the object.
    """
    text = F.col(text) if isinstance(text, str) else text
    mark = F.md5(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    return F.when(F.try_variant_get(both, "$[1]", "string") == mark, F.try_variant_get(both, "$[0]", "map<string,variant>"))


def value_kind(value: Column) -> Column:
    """'null', 'text', 'whole' (a number without fraction or exponent that fits 64 bits), 'number' or 'other'; null if there is no value."""
    found = F.schema_of_variant(value)
    return (F.when(found.isNull(), None).when(found == "VOID", "null").when(found == "STRING", "text").when(found == "BIGINT", "whole")
            .when((found == "DOUBLE") | found.startswith("DECIMAL"), "number").otherwise("other"))


def has_kind(value: Column, *kinds: str) -> Column:
    """Whether a value is null, missing, or of one of the kinds that ``value_kind`` tells apart; its type is worked out once."""
    types = {"text": "STRING", "whole": "BIGINT", "number": "DOUBLE|DECIMAL.*"}
    return F.coalesce(F.schema_of_variant(value).rlike(f"^(VOID|{'|'.join(types[k] for k in kinds)})$"), F.lit(True))


def numbers_as_written(text: Column | str) -> Column:
    """The fields of a valid JSON object as text, numbers with the digits they have in it."""
    text = F.col(text) if isinstance(text, str) else text
    return F.from_json(F.regexp_replace(text, _NUMBER, '$1"$2"'), "map<string,string>")
