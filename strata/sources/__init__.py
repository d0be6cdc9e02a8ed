"""Sources: landing tables, landing files and stored tables."""

from strata.sources.documents import discover_fields, parse_documents
from strata.sources.files import (
    file_headers,
    read_delimited,
    read_delimited_files,
    read_json_documents,
    read_json_text,
    with_source_file,
)
from strata.sources.landing import RawSources

__all__ = ["RawSources", "discover_fields", "file_headers", "parse_documents", "read_delimited",
           "read_delimited_files", "read_json_documents", "read_json_text", "with_source_file"]
