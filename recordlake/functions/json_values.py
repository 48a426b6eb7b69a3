"""Strict decoding of reply bodies.

A body counts as JSON only when it is exactly one JSON value, with white space
allowed around it; a repeated field name keeps its last value.  Spark's own
parsers either accept trailing text or reject repeated names, so decoding runs
over Arrow batches around Python's C-accelerated ``json`` module.
Everything that follows the decode (classification, exploding, flattening,
aggregation) stays in Spark expressions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from decimal import Decimal

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordlake._ship import ship_by_value
from recordlake.functions.naming import column_name

# Executors receive this module's functions inside the UDFs themselves, so the
# package does not have to be installed on every worker.
ship_by_value(__name__)

# Shape of a decoded body: whether it decodes, whether its value is truthy,
# whether it is an array, how many bronze records it yields and its JSON type.
BODY_SHAPE = T.StructType(
    [
        T.StructField("valid", T.BooleanType()),
        T.StructField("truthy", T.BooleanType()),
        T.StructField("is_array", T.BooleanType()),
        T.StructField("n_records", T.LongType()),
        T.StructField("kind", T.StringType()),
    ]
)

# One path step of a leaf, one observed kind of value below it.
LEAF_FACT = T.StructType(
    [T.StructField("sub", T.ArrayType(T.StringType())), T.StructField("kind", T.StringType())]
)
LEAF = T.StructType(
    [
        T.StructField("path", T.ArrayType(T.StringType())),
        T.StructField("facts", T.ArrayType(LEAF_FACT)),
    ]
)

_INT64 = (-(2**63), 2**63 - 1)

#: Characters of records and shapes that a worker hands over at once.
CHARACTERS_AT_ONCE = 4_000_000
#: Shapes whose signatures a worker keeps.
CACHED_SHAPES = 2_000


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


class WholeDouble(int):
    """A whole number that was written with a fraction or an exponent."""


def _fractional(text: str):
    """Value of a number with a fraction or an exponent.

    Large whole ones are written back without an exponent, which Spark would give them.
    One beyond the range of a double stays as its text.
    """
    value = float(text)
    if math.isinf(value):
        return text
    return WholeDouble(value) if abs(value) >= 1e7 and value.is_integer() else value


def strict_decoder() -> json.JSONDecoder:
    """A decoder that rejects NaN and Infinity (decoders do not pickle: build one per batch)."""
    return json.JSONDecoder(parse_constant=_reject_constant, parse_float=_fractional)


def _json_text(value) -> str:
    """Compact JSON; half of a surrogate pair, which no column can hold, becomes a question mark."""
    text = json.dumps(value, ensure_ascii=False, separators=(",", ":"), allow_nan=False)
    return text if text.isascii() else text.encode("utf-8", "replace").decode()


def decode(text: str | None, decoder: json.JSONDecoder | None = None):
    """(ok, value) for one body; ok is False when the text is not exactly one JSON value."""
    if text is None:
        return False, None
    try:
        return True, (decoder or strict_decoder()).decode(text)
    except (ValueError, RecursionError):
        return False, None


def json_kind(value) -> str:
    """JSON type name of a decoded value."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    return "array" if isinstance(value, list) else "object"


def _shape(text, decoder):
    ok, value = decode(text, decoder)
    if not ok:
        return (False, False, False, 0, None)
    if isinstance(value, list):
        return (True, bool(value), True, len(value), "array")
    return (True, bool(value), False, 0 if value is None else 1, json_kind(value))


def canonical(value) -> str:
    """Compact JSON text of a decoded value."""
    return _json_text(value)


def plain_numbers(obj: dict, text_columns: frozenset[str], above: tuple[str, ...] = ()) -> dict:
    """The record with numbers that go to text columns as plain decimal text, never with an exponent."""
    for name, v in obj.items():
        if isinstance(v, dict):
            plain_numbers(v, text_columns, (*above, name))
        elif isinstance(v, float) and column_name([*above, name]) in text_columns:
            obj[name] = format(Decimal(repr(v)), "f")
    return obj


def _records_and_shapes(text, decoder, signature=None, text_columns=frozenset()):
    """Bronze records of a body with their shape signatures, from one decode."""
    signature = signature or shape_signature
    ok, value = decode(text, decoder)
    if not ok or value is None:
        return []
    items = value if isinstance(value, list) else [value]
    shapes = [signature(v) if isinstance(v, dict) else None for v in items]
    return [(canonical(plain_numbers(v, text_columns)) if isinstance(v, dict) else None, s) for v, s in zip(items, shapes)]


def _scalar_kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, WholeDouble):
        return "double"
    if isinstance(v, int):
        return "bigint" if _INT64[0] <= v <= _INT64[1] else "double"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def _facts(v, sub, out):
    kind = _scalar_kind(v)
    out.append((list(sub), kind))
    if kind == "array":
        for e in v:
            _facts(e, sub + ["[]"], out)
    elif kind == "object":
        for k, e in v.items():
            _facts(e, sub + [k], out)


def _leaves(obj, prefix, out):
    for k, v in obj.items():
        path = prefix + [k]
        if isinstance(v, dict) and v:
            _leaves(v, path, out)
        elif isinstance(v, dict):
            continue
        else:
            facts = []
            _facts(v, [], facts)
            out.append((path, facts))


def shape_signature(obj: dict) -> str:
    """Canonical text of a record's shape: each leaf path with the set of kinds found below it.

    Records of the same shape share one signature whatever their values or
    array lengths, so Spark can count records per shape and expand only the
    distinct shapes into leaves.  The text is JSON of
    ``array<struct<path: array<string>, facts: array<struct<sub: array<string>, kind: string>>>>``.
    """
    leaves = []
    _leaves(obj, [], leaves)
    items = sorted((p, sorted({(tuple(sub), kind) for sub, kind in facts})) for p, facts in leaves)
    return _json_text([{"path": p, "facts": [{"sub": list(sub), "kind": kind} for sub, kind in f]} for p, f in items])


def _descriptor(v):
    """Hashable shape of a value: kinds of scalars, sorted fields of objects, kind sets of arrays."""
    if isinstance(v, dict):
        return ("{", tuple(sorted((k, _descriptor(x)) for k, x in v.items())))
    if isinstance(v, list):
        return ("[", frozenset(_descriptor(e) for e in v))
    return _scalar_kind(v)


def _descriptor_facts(d, sub, out):
    if isinstance(d, str):
        out.add((sub, d))
    elif d[0] == "[":
        out.add((sub, "array"))
        for e in d[1]:
            _descriptor_facts(e, sub + ("[]",), out)
    else:
        out.add((sub, "object"))
        for k, x in d[1]:
            _descriptor_facts(x, sub + (k,), out)


def _descriptor_leaves(d, prefix, out):
    for k, x in d[1]:
        path = prefix + [k]
        if not isinstance(x, str) and x[0] == "{":
            if x[1]:
                _descriptor_leaves(x, path, out)
            continue
        facts = set()
        _descriptor_facts(x, (), facts)
        out.append((path, sorted(facts)))


def signature_of_descriptor(d) -> str:
    """The shape signature (see :func:`shape_signature`) of an object's descriptor."""
    leaves = []
    _descriptor_leaves(d, [], leaves)
    leaves.sort()
    return _json_text([{"path": p, "facts": [{"sub": list(sub), "kind": kind} for sub, kind in f]} for p, f in leaves])


class SignatureCache:
    """Signatures by shape descriptor: records of a frequent shape build their text once."""

    def __init__(self):
        self._by_shape: dict = {}

    def __call__(self, obj: dict) -> str:
        d = _descriptor(obj)
        sig = self._by_shape.get(d)
        if sig is None:
            if len(self._by_shape) >= CACHED_SHAPES:
                self._by_shape.clear()
            sig = self._by_shape[d] = signature_of_descriptor(d)
        return sig


def body_signatures_py(text: str | None, decoder: json.JSONDecoder | None = None, signature=None):
    """Shape signature of every record of a body; null for non-object records."""
    signature = signature or shape_signature
    ok, value = decode(text, decoder)
    if not ok or value is None:
        return []
    items = value if isinstance(value, list) else [value]
    return [signature(v) if isinstance(v, dict) else None for v in items]


def record_signature_py(text: str | None, signature=None):
    """Shape signature of one record given as JSON text (null for non-objects)."""
    if text is None:
        return None
    value = json.loads(text)
    return (signature or shape_signature)(value) if isinstance(value, dict) else None


@F.pandas_udf(BODY_SHAPE)
def _body_shape_udf(bodies: pd.Series) -> pd.DataFrame:
    dec = strict_decoder()
    rows = [_shape(b, dec) for b in bodies]
    return pd.DataFrame(rows, columns=["valid", "truthy", "is_array", "n_records", "kind"])


def record_rows(
    batches: Iterator[pa.RecordBatch], fields: list[str], of_body: Callable[[str | None], list[tuple]]
) -> Iterator[pa.RecordBatch]:
    """One row per record of the body in the last column: the other columns, ``record_index`` and text ``fields``.

    A body holds many records, and a shape is often longer than its record, so rows are
    handed over whenever they hold ``CHARACTERS_AT_ONCE``, however many bodies come together.
    """
    for batch in batches:
        kept, bodies = batch.columns[:-1], batch.column(batch.num_columns - 1)
        names = [*batch.schema.names[:-1], "record_index", *fields]
        rows, places, made, size = [], [], [], 0

        def portion() -> pa.RecordBatch:
            texts = [pa.array(column, pa.string()) for column in zip(*made)] or [pa.array([], pa.string())] * len(fields)
            return pa.RecordBatch.from_arrays([*(c.take(pa.array(rows, pa.int64())) for c in kept), pa.array(places, pa.int32()), *texts], names)

        for row, body in enumerate(bodies):
            for place, values in enumerate(of_body(body.as_py())):
                rows.append(row)
                places.append(place)
                made.append(values)
                size += sum(len(v) for v in values if v)
                if size >= CHARACTERS_AT_ONCE:
                    yield portion()
                    rows, places, made, size = [], [], [], 0
        yield portion()


def _with_records(bodies: DataFrame, fields: list[str], run: Callable) -> DataFrame:
    added = [T.StructField("record_index", T.IntegerType()), *(T.StructField(f, T.StringType()) for f in fields)]
    return bodies.mapInArrow(run, T.StructType([*bodies.schema.fields[:-1], *added]))


def body_records_and_shapes(bodies: DataFrame, text_columns: tuple[str, ...] = ()) -> DataFrame:
    """Each record of the bodies in the last column: the other columns, record_index, record as JSON text and signature.

    Numbers that belong to one of the bronze columns ``text_columns`` are given as text.
    """
    columns, fields = frozenset(text_columns), ["record", "signature"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dec, cache = strict_decoder(), SignatureCache()
        return record_rows(batches, fields, lambda body: _records_and_shapes(body, dec, cache, columns))

    return _with_records(bodies, fields, run)


def body_shape(body: Column) -> Column:
    """Struct(valid, truthy, is_array, n_records, kind) describing a reply body."""
    return _body_shape_udf(body)


@F.pandas_udf(T.StringType())
def _record_signature_udf(records: pd.Series) -> pd.Series:
    cache = SignatureCache()
    return pd.Series([record_signature_py(r, cache) for r in records])


def body_signatures(bodies: DataFrame) -> DataFrame:
    """Each record of the bodies in the last column: the other columns, record_index and signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dec, cache = strict_decoder(), SignatureCache()
        return record_rows(batches, ["signature"], lambda body: [(s,) for s in body_signatures_py(body, dec, cache)])

    return _with_records(bodies, ["signature"], run)


def record_signature(record: Column) -> Column:
    """string: the shape signature of a record given as canonical JSON text."""
    return _record_signature_udf(record)


def signature_leaves(signature: Column) -> Column:
    """array<struct<path, facts>>: the leaves of a shape signature, parsed by Spark."""
    return F.from_json(signature, T.ArrayType(LEAF))
