"""Record schemas given as Avro JSON text.

Schema files may carry ``//`` line comments and ``/* */`` block comments
before or between fields; they are removed before parsing.  Only flat
records of primitive types and two-branch nullable unions are supported,
which is what the event record uses.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import types as T

# Avro primitive type -> Spark SQL type name.
AVRO_TO_SQL = {
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "string": "string",
    "bytes": "binary",
}

# Spark SQL type name -> Spark data type.
SQL_TYPES = {
    "boolean": T.BooleanType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "binary": T.BinaryType(),
}

_NO_DEFAULT = object()


@dataclass(frozen=True)
class RecordField:
    name: str
    avro_type: str          # primitive type of the value
    nullable: bool          # a union with null
    null_first: bool        # union branch 0 is null
    default: Any = _NO_DEFAULT

    @property
    def sql_type(self) -> str:
        return AVRO_TO_SQL[self.avro_type]

    @property
    def data_type(self) -> T.DataType:
        return SQL_TYPES[self.sql_type]

    @property
    def has_default(self) -> bool:
        return self.default is not _NO_DEFAULT


@dataclass(frozen=True)
class RecordSchema:
    name: str
    fields: list[RecordField]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def spark_struct(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.data_type, True) for f in self.fields])

    def ddl(self) -> str:
        """Column list for ``CREATE TABLE``, names quoted, in record order."""
        return ", ".join(f"`{f.name}` {f.sql_type.upper()}" for f in self.fields)


def strip_comments(text: str) -> str:
    """Remove ``//`` and ``/* */`` comments outside JSON strings."""
    out = []
    i, n = 0, len(text)
    in_string = False
    while i < n:
        c = text[i]
        if in_string:
            out.append(c)
            if c == "\\" and i + 1 < n:
                out.append(text[i + 1])
                i += 2
                continue
            if c == '"':
                in_string = False
            i += 1
        elif c == '"':
            in_string = True
            out.append(c)
            i += 1
        elif text.startswith("//", i):
            j = text.find("\n", i)
            i = n if j < 0 else j
        elif text.startswith("/*", i):
            j = text.find("*/", i + 2)
            i = n if j < 0 else j + 2
        else:
            out.append(c)
            i += 1
    return "".join(out)


def _field(spec: dict) -> RecordField:
    t = spec["type"]
    default = spec.get("default", _NO_DEFAULT)
    if isinstance(t, list):
        branches = [b for b in t if b != "null"]
        if len(t) != 2 or len(branches) != 1 or not isinstance(branches[0], str):
            raise ValueError(f"field {spec['name']}: only [null, primitive] unions are supported")
        return RecordField(spec["name"], branches[0], True, t[0] == "null", default)
    if isinstance(t, dict):
        t = t.get("type")
    if t not in AVRO_TO_SQL:
        raise ValueError(f"field {spec['name']}: unsupported type {t!r}")
    return RecordField(spec["name"], t, False, False, default)


def parse_record_schema(text: str) -> RecordSchema:
    """Parse Avro record-schema JSON text (comments allowed)."""
    spec = json.loads(strip_comments(text))
    if spec.get("type") != "record":
        raise ValueError("schema is not a record")
    return RecordSchema(spec["name"], [_field(f) for f in spec["fields"]])


def avro_schema_json(text: str) -> str:
    """The schema as plain JSON, comments removed (for Avro reader options)."""
    return json.dumps(json.loads(strip_comments(text)))
