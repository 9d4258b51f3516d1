"""Helpers for column and object identifiers: quoting, case normalization and schema lookup."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loadbay.errors import InvalidArgumentError, MissingColumnError


def quote_identifier(name: str) -> str:
    """Quote a name as a single SQL identifier, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quote_identifier(name))


def find_field(schema: StructType, name: str) -> StructField:
    """Look up a schema field by name, ignoring case."""
    for field in schema:
        if field.name.lower() == name.lower():
            return field
    raise MissingColumnError(f"there is no column >>{name}<<")


def normalize_identifier(name: str) -> str:
    """Normalize a name to its data dictionary form: trimmed, and uppercased unless double-quoted."""
    name = name.strip()
    is_quoted = len(name) > 1 and name[0] == name[-1] == '"'
    normalized = name[1:-1] if is_quoted else name.upper()
    if '"' in normalized:
        raise InvalidArgumentError(f"the double quotes in >>{name}<< are unbalanced")
    if not normalized:
        raise InvalidArgumentError("a name is empty")
    return normalized
