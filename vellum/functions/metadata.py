"""Extraction of typed fields from native metadata documents.

A document's ``metadata_fields`` is a list of (block, type_name, value) where
``value`` is JSON text whose shape depends on the field. Fields are found by
searching that list (a field may sit anywhere, and a name may repeat), and the
JSON is parsed with a declared schema per field, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AUTHOR_JSON = (
    "array<struct<authorName:struct<value:string>,"
    "authorAffiliation:struct<value:string>,"
    "authorIdentifier:struct<value:string>>>"
)
GRANT_JSON = (
    "array<struct<grantNumberAgency:struct<value:string>,"
    "grantNumberValue:struct<value:string>>>"
)
SOFTWARE_FIELDS = {
    "title": "swTitle",
    "description": "swDescription",
    "license_text": "swLicense",
    "repo_url": "swCodeRepositoryLink",
}


def fields_of(block: str, type_name: str, fields: Column | None = None) -> Column:
    """All elements of ``metadata_fields`` with this block and type name, in list order."""
    fields = F.col("metadata_fields") if fields is None else fields
    return F.filter(fields, lambda f: (f["block"] == block) & (f["type_name"] == type_name))


def has_block(block: str, fields: Column | None = None) -> Column:
    fields = F.col("metadata_fields") if fields is None else fields
    return F.exists(fields, lambda f: f["block"] == block)


def record_array(block: str, type_name: str, json_schema: str) -> Column:
    """Concatenate the JSON arrays of records of every matching field, in list order.

    A field whose value does not parse contributes nothing.
    """
    parsed = F.transform(fields_of(block, type_name), lambda f: F.from_json(f["value"], json_schema))
    return F.flatten(F.filter(parsed, lambda a: a.isNotNull()))


def text_values(value: Column) -> Column:
    """A JSON value that is a string or an array of strings, as an array of strings."""
    is_array = F.startswith(F.ltrim(value), F.lit("["))
    return F.when(is_array, F.from_json(value, "array<string>")).otherwise(
        F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>")
    )


def first_field_values(block: str, type_name: str) -> Column:
    """Text values of the first matching field, or NULL when the field is absent."""
    return text_values(F.get(fields_of(block, type_name), 0)["value"])
