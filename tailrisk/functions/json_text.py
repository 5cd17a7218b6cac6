"""Fields of JSON text, with every value exactly as it was delivered.

Spark's own JSON functions read a value into a type: ``1.50`` comes back as 1.5,
a number given as text can pass for a number, and whatever follows the first
object is ignored. Here each field keeps its kind and its own text, so that a
feed's changes can be judged and stored unaltered. Kinds are ``string``,
``integer`` (a number without fraction and exponent, however long), ``number``
(any other), ``boolean``, ``null``, ``array`` and ``object``.
"""

from __future__ import annotations

import json
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VALUE = T.StructType([T.StructField("kind", T.StringType()), T.StructField("text", T.StringType())])
FIELDS = T.MapType(T.StringType(), VALUE)
DOCUMENT = T.StructType([T.StructField("fields", FIELDS),
                         T.StructField("items", T.ArrayType(FIELDS))])

_ARROW_FIELDS = pa.map_(pa.string(), pa.struct([("kind", pa.string()), ("text", pa.string())]))
_ARROW_DOCUMENT = pa.struct([("fields", _ARROW_FIELDS), ("items", pa.list_(_ARROW_FIELDS))])


class Integer(str):
    """The digits of a number without fraction and exponent."""


class Number(str):
    """The text of any other number."""


def _refuse(word: str) -> None:
    raise ValueError(f"{word} is no JSON value")


_DECODER = json.JSONDecoder(parse_int=Integer, parse_float=Number, parse_constant=_refuse)
_KINDS = {Integer: "integer", Number: "number", str: "string", bool: "boolean",
          type(None): "null", list: "array", dict: "object"}


def parse_object(text: str | None) -> dict | None:
    """The one JSON object that makes up the text, numbers as ``Integer`` and
    ``Number``; None for anything else, nesting beyond Python's limit included."""
    try:
        value = _DECODER.decode(text) if text is not None else None
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def kind_of(value: object) -> str:
    return _KINDS[type(value)]


def _storable(text: str) -> str:
    """Half of a surrogate pair, which an escape can deliver, has no UTF-8."""
    return text.encode("utf-8", "replace").decode("utf-8")


def _as_json(value: object) -> str:
    if isinstance(value, (Integer, Number)):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{_as_json(k)}:{_as_json(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_as_json, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _fields(value: object, without: str | None = None) -> list | None:
    """Name, kind and text of each field; None if the value is no object. The
    text of the field ``without`` is left out."""
    if not isinstance(value, dict):
        return None
    return [(_storable(name), {
        "kind": kind_of(v),
        "text": None if name == without else _storable(v if type(v) is str else _as_json(v)),
    }) for name, v in value.items()]


SHAPES = "array<struct<path:string,kind:string,values:bigint>>"
_ARROW_SHAPES = pa.list_(pa.struct([("path", pa.string()), ("kind", pa.string()), ("values", pa.int64())]))


def _shapes(value: dict | None) -> list | None:
    if value is None:
        return None
    counts, waiting = Counter(), [("", value)]
    while waiting:
        path, outer = waiting.pop()
        inside = (((f"{path}.{name}" if path else name), v) for name, v in outer.items()) if isinstance(
            outer, dict) else ((f"{path}[]", v) for v in outer)
        for inner_path, inner in inside:
            counts[_storable(inner_path), kind_of(inner)] += 1
            if isinstance(inner, (dict, list)):
                waiting.append((inner_path, inner))
    return [{"path": path, "kind": kind, "values": n} for (path, kind), n in counts.items()]


def json_shapes(text: Column) -> Column:
    """Where in a JSON object values of which kind stand, and how many: field names
    joined by dots, with ``[]`` for the elements of an array. Null if the text is no
    JSON object."""
    @F.arrow_udf(returnType=SHAPES)
    def read(texts: pa.Array) -> pa.Array:
        return pa.array([_shapes(parse_object(t)) for t in texts.to_pylist()], _ARROW_SHAPES)
    return read(text)


def json_fields(text: Column) -> Column:
    """The fields of a JSON object: a map from name to kind and text (strings
    unquoted with escapes resolved, other values as JSON). Null if the text,
    apart from surrounding white space, is not exactly one well-formed object."""
    @F.arrow_udf(returnType=FIELDS)
    def read(texts: pa.Array) -> pa.Array:
        return pa.array([_fields(parse_object(t)) for t in texts.to_pylist()], _ARROW_FIELDS)
    return read(text)


def json_document(text: Column, list_field: str) -> Column:
    """``fields`` as in ``json_fields``, and ``items``: the fields of each
    element of the array under ``list_field`` (null for an element that is no
    object; null altogether if there is no array). The array's own text is null."""
    @F.arrow_udf(returnType=DOCUMENT)
    def read(texts: pa.Array) -> pa.Array:
        return pa.array([_document(parse_object(t), list_field) for t in texts.to_pylist()],
                        _ARROW_DOCUMENT)
    return read(text)


def _document(value: dict | None, list_field: str) -> dict | None:
    if value is None:
        return None
    items = value.get(list_field)
    if not isinstance(items, list):
        return {"fields": _fields(value), "items": None}
    return {"fields": _fields(value, without=list_field), "items": [_fields(i) for i in items]}


def typed(value: Column, data_type: T.DataType) -> Column:
    """A field's value in its declared type; null where the delivered value has
    another. A date is a string ``YYYY-MM-DD`` that names an existing day."""
    kind, text = value["kind"], value["text"]
    if isinstance(data_type, T.LongType):
        return F.when(kind == "integer", text.try_cast("bigint"))
    if isinstance(data_type, T.DoubleType):
        return F.when(kind.isin("integer", "number"), text.try_cast("double"))
    if isinstance(data_type, T.DateType):
        return F.when((kind == "string") & text.rlike(r"\A\d{4}-\d{2}-\d{2}\z"),
                      text.try_cast("date"))
    if isinstance(data_type, T.StringType):
        return F.when(kind == "string", text)
    raise TypeError(f"no JSON reading for {data_type.simpleString()}")


def typed_struct(fields: Column, declared: T.StructType) -> Column:
    """The declared fields as a struct; null if there is no object."""
    return F.when(fields.isNotNull(), F.struct(
        *[typed(fields[f.name], f.dataType).alias(f.name) for f in declared.fields]))


def drifted_fields(fields: Column, declared: T.StructType) -> Column:
    """The entries whose name is not declared (case matters) or whose value,
    unless null, has another type than the declared one."""
    def drifted(name: Column, value: Column) -> Column:
        wrong = ~name.isin(*[f.name for f in declared.fields])
        for f in declared.fields:
            wrong = wrong | ((name == f.name) & (value["kind"] != "null")
                             & typed(value, f.dataType).isNull())
        return wrong
    return F.map_filter(fields, drifted)


def _quoted(text: Column) -> Column:
    listed = F.to_json(F.array(text))
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


def fields_as_json(fields: Column) -> Column:
    """Fields written back as one JSON object, numbers digit by digit; null if
    there are none."""
    entries = F.transform(F.map_entries(fields), lambda e: F.concat(
        _quoted(e["key"]), F.lit(":"),
        F.when(e["value"]["kind"] == "string", _quoted(e["value"]["text"]))
        .otherwise(e["value"]["text"])))
    return F.when(F.size(fields) > 0,
                  F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}")))


def _texts(fields: Column) -> Column:
    return F.transform_values(fields, lambda _, v: F.when(v["kind"] != "null", v["text"]))


def object_fields(text: Column) -> Column:
    """The fields of a JSON object as a map of texts, a null value as null.
    Null if the text is no JSON object."""
    return _texts(json_fields(text))


def object_lists(text: Column, field: str) -> Column:
    """The same for a field that holds a list of objects: an array of maps."""
    return F.transform(json_document(text, field)["items"], _texts)
