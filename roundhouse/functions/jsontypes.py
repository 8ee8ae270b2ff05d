"""JSON value kinds of VARIANT values, used by the validators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading word of schema_of_variant() -> JSON kind.
KIND_OF_TYPE = {
    "VOID": "null", "STRING": "string", "BOOLEAN": "boolean",
    "BIGINT": "integer", "INT": "integer", "SMALLINT": "integer", "TINYINT": "integer",
    "DECIMAL": "decimal", "DOUBLE": "double", "FLOAT": "double",
    "OBJECT": "object", "ARRAY": "array",
}


def json_kind(v: Column) -> Column:
    """Kind of a VARIANT value as the validator sees it.

    Returns one of ``object, array, string, integer, decimal, double, boolean,
    null`` for a present value (``null`` meaning JSON null) and SQL NULL when
    the value is absent.  JSON integers that fit in 64 bits parse as BIGINT;
    wider integers and numbers written with a fraction parse as DECIMAL;
    exponent notation parses as DOUBLE.  The value is referenced once, so the
    expression stays cheap when the optimizer inlines it.
    """
    kinds = F.create_map(*[F.lit(x) for kv in KIND_OF_TYPE.items() for x in kv])
    leading_word = F.substring_index(F.substring_index(F.schema_of_variant(v), "(", 1), "<", 1)
    return F.try_element_at(kinds, leading_word)


def json_type_name(kind: Column) -> Column:
    """Map a kind to the JSON type names ``object, array, string, number, boolean, null``."""
    return (F.when(kind.isin("integer", "decimal", "double"), "number")
            .otherwise(kind))
