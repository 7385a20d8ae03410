"""Declared schemas of the harvested raw tables and constraints of the catalog.

Raw tables are always read with these schemas, never inferred, so a file
with a drifted layout fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


COLLECTION_ITEMS = _s(
    ("identifier", StringType()),
    ("page_start", LongType()),
    ("item_pos", IntegerType()),
    ("name", StringType()),
    ("type", StringType()),
    ("url", StringType()),
    ("description", StringType()),
    ("published_at", StringType()),
)

DATASET_ITEMS = _s(
    ("global_id", StringType()),
    ("page_start", LongType()),
    ("item_pos", IntegerType()),
    ("name", StringType()),
    ("type", StringType()),
    ("url", StringType()),
    ("description", StringType()),
    ("published_at", StringType()),
    ("parent_alias", StringType()),
    ("parent_name", StringType()),
    ("storage_identifier", StringType()),
    ("subjects", ArrayType(StringType())),
    ("keywords", ArrayType(StringType())),
    ("publications", ArrayType(_s(("citation", StringType()), ("url", StringType())))),
    ("contacts", ArrayType(_s(("name", StringType()), ("affiliation", StringType())))),
)

FILE_ITEMS = _s(
    ("file_id", StringType()),
    ("page_start", LongType()),
    ("item_pos", IntegerType()),
    ("name", StringType()),
    ("type", StringType()),
    ("url", StringType()),
    ("description", StringType()),
    ("published_at", StringType()),
    ("file_type", StringType()),
    ("file_content_type", StringType()),
    ("size_in_bytes", LongType()),
    ("md5", StringType()),
    ("checksum", _s(("type", StringType()), ("value", StringType()))),
    ("unf", StringType()),
    ("file_persistent_id", StringType()),
    ("dataset_name", StringType()),
    ("dataset_id", LongType()),
    ("dataset_persistent_id", StringType()),
    ("dataset_citation", StringType()),
)

NATIVE_DOCS = _s(
    ("dataset_persistent_id", StringType()),
    ("persistent_url", StringType()),
    ("license", _s(("name", StringType()), ("uri", StringType()))),
    ("files", ArrayType(_s(("label", StringType()), ("download_count", LongType())))),
    (
        "metadata_fields",
        ArrayType(_s(("block", StringType()), ("type_name", StringType()), ("value", StringType()))),
    ),
)

DOWNLOAD_METRICS = _s(("id", LongType()), ("pid", StringType()), ("count", LongType()))

DOWNLOAD_EVENTS = _s(
    ("event_id", LongType()),
    ("kind", StringType()),
    ("file_id", StringType()),
    ("dataset_persistent_id", StringType()),
    ("u_id", LongType()),
    ("source", StringType()),
    ("event_time", TimestampNTZType()),
    ("arrived_at", TimestampNTZType()),
)

CATALOG_CHANGES = _s(
    ("change_id", LongType()),
    ("table_name", StringType()),
    ("op", StringType()),
    ("changed_at", TimestampNTZType()),
    ("ds_id", StringType()),
    ("file_id", StringType()),
    ("collection_alias", StringType()),
    ("grant_number", StringType()),
    ("agency_name", StringType()),
    ("amount", DecimalType(18, 2)),
    ("size_in_bytes", LongType()),
)

ACCOUNTS = _s(
    ("u_id", LongType()),
    ("email", StringType()),
    ("display_name", StringType()),
    ("secret", StringType()),
    ("registered", BooleanType()),
    ("admin_since", DateType()),
)

LOGIN_ATTEMPTS = _s(
    ("attempt_id", LongType()),
    ("u_id", LongType()),
    ("typed_secret", StringType()),
    ("attempted_at", TimestampNTZType()),
)

KEYWORD_ALIASES = _s(("alias", StringType()), ("keyword", StringType()))

RAW_SCHEMAS: dict[str, StructType] = {
    "collection_items": COLLECTION_ITEMS,
    "dataset_items": DATASET_ITEMS,
    "file_items": FILE_ITEMS,
    "native_docs": NATIVE_DOCS,
    "download_metrics": DOWNLOAD_METRICS,
    "download_events": DOWNLOAD_EVENTS,
    "catalog_changes": CATALOG_CHANGES,
    "accounts": ACCOUNTS,
    "login_attempts": LOGIN_ATTEMPTS,
    "keyword_aliases": KEYWORD_ALIASES,
}

# Natural key of every landed raw table.
RAW_KEYS: dict[str, str] = {
    "collection_items": "identifier",
    "dataset_items": "global_id",
    "file_items": "file_id",
    "native_docs": "dataset_persistent_id",
    "download_metrics": "id",
    "download_events": "event_id",
    "accounts": "u_id",
    "login_attempts": "attempt_id",
    "catalog_changes": "change_id",
}

# The thirteen subjects a dataset may be filed under.
ALLOWED_SUBJECTS = (
    "Arts and Humanities",
    "Astronomy and Astrophysics",
    "Business and Management",
    "Chemistry",
    "Computer and Information Science",
    "Earth and Environmental Sciences",
    "Engineering",
    "Law",
    "Mathematical Sciences",
    "Medicine, Health and Life Sciences",
    "Other",
    "Physics",
    "Social Sciences",
)

# The twenty-seven file types a file may carry.
ALLOWED_FILE_TYPES = (
    "Adobe PDF",
    "AVI Video",
    "Comma Separated Values",
    "Fixed Field Text Data",
    "Gzip Archive",
    "JSON",
    "Markdown Text",
    "Mathematica",
    "MATLAB Data",
    "MATLAB Source Code",
    "MS Excel Spreadsheet",
    "MS Word",
    "Network Common Data Form",
    "Plain Text",
    "PNG Image",
    "Python Source Code",
    "Quicktime Video",
    "R Syntax",
    "Rich Text Format",
    "Shapefile as ZIP Archive",
    "Stata Syntax",
    "Tab-Delimited",
    "TAR Archive",
    "TIFF Image",
    "Unknown",
    "XZ Archive",
    "ZIP Archive",
)

# Declared widths, in characters, of the catalog's text columns.
CATALOG_WIDTHS: dict[str, dict[str, int]] = {
    "files_table": {"file_id": 50, "ds_id": 50, "filetype": 100, "title": 1000, "description": 1000},
    "datasets_table": {"ds_id": 50, "title": 300, "description": 1000, "url": 50},
    "collections_table": {"title": 500},
    "publications_table": {"citation": 750, "url": 250},
    "keywords_table": {"keyword": 100},
    "subjects_table": {"subject": 100},
    "grants_table": {"grant_number": 250, "agency": 250},
    "software_table": {"name": 25},
    "analyzes_table": {"title": 500, "description": 1000, "repo_url": 250},
}
