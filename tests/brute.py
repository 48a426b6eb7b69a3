"""Plain-Python versions of the JSON-heavy queries, row by row, for comparison.

They read the Parquet tables with pyarrow and apply the rules directly, with
no Spark, so a disagreement points at the Spark plan.
"""

from __future__ import annotations

import json
import re
import unicodedata

import pyarrow.parquet as pq

# Characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

TEXT_COLUMNS = [
    "numero_perdcomp",
    "tipo_documento",
    "tipo_credito",
    "situacao",
    "descricao_situacao",
    "contribuinte_ni",
    "contribuinte_nome",
    "data_transmissao",
    "data_atualizacao",
]


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def strip_ws(s: str) -> str:
    return s.strip(WHITE_SPACE)


def norm_key(s: str) -> str:
    digits = "".join(ch for ch in s if unicodedata.category(ch) == "Nd")
    return digits.rjust(14, "0")


def snake(name: str) -> str:
    small, capital, digit = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    out = ""
    for i, ch in enumerate(name):
        if ch in capital and i > 0:
            starts_word = i + 1 < len(name) and name[i + 1] in small
            if starts_word or name[i - 1] in small + digit:
                out += "_"
        out += ch
    return out.lower()


def decode(body):
    if body is None:
        return False, None
    try:
        return True, json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return False, None


def outcome(status, body) -> str:
    if status is None:
        return "transport_error"
    if status == 412:
        return "precondition_failed"
    if 400 <= status <= 599:
        return "http_error"
    ok, v = decode(body)
    if not ok:
        return "not_json"
    return "data" if v else "empty"


def distinct_replies(replies: list[dict]) -> list[dict]:
    seen = {}
    for r in replies:
        seen.setdefault(r["response_id"], r)
    return list(seen.values())


def leaves(obj: dict, prefix=()):
    for k, v in obj.items():
        p = prefix + (k,)
        if isinstance(v, dict):
            yield from leaves(v, p)
        else:
            yield p, v


def text_of(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def bronze_rows(reply: dict) -> list[dict]:
    """Bronze rows (declared columns) of one reply."""
    status, body = reply["status"], reply["body"]
    if status is None or not 200 <= status <= 299:
        return []
    ok, v = decode(body)
    if not ok or v is None:
        return []
    items = v if isinstance(v, list) else [v]
    out = []
    for i, item in enumerate(items):
        row = {"response_id": reply["response_id"], "record_index": i, "key": reply["key"]}
        values = {}
        if isinstance(item, dict):
            for path, value in leaves(item):
                values[snake("_".join(path))] = value
        for c in TEXT_COLUMNS:
            row[c] = text_of(values.get(c))
        out.append(row)
    return out


def listed_keys(key_lines: list[dict], list_name: str | None = None) -> set[str]:
    keys = set()
    for line in key_lines:
        s = strip_ws(line["line"])
        if s and (list_name is None or line["list_name"] == list_name):
            keys.add(norm_key(s))
    return keys


def ingest_bronze(tables_dir: str) -> list[dict]:
    keys = listed_keys(rows(tables_dir, "key_lines"))
    backfill = {r["run_id"] for r in rows(tables_dir, "fetch_runs") if r["run_kind"] == "backfill"}
    replies = distinct_replies(
        [r for r in rows(tables_dir, "api_responses") if r["run_id"] in backfill and r["key"] in keys]
    )
    return [b for r in replies for b in bronze_rows(r)]


def all_bronze(tables_dir: str) -> list[dict]:
    return [b for r in distinct_replies(rows(tables_dir, "api_responses")) for b in bronze_rows(r)]


def data_records(tables_dir: str):
    """(reply, record) for every object record of every distinct data reply."""
    for r in distinct_replies(rows(tables_dir, "api_responses")):
        if outcome(r["status"], r["body"]) != "data":
            continue
        _, v = decode(r["body"])
        for item in v if isinstance(v, list) else [v]:
            if isinstance(item, dict):
                yield r, item


def _kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint" if -(2**63) <= v < 2**63 else "double"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def merged_type(values: list) -> str:
    kinds = {_kind(v) for v in values} - {"null"}
    if not kinds:
        return "string"
    if kinds == {"array"}:
        return f"array<{merged_type([e for v in values if isinstance(v, list) for e in v])}>"
    if kinds == {"object"}:
        objs = [v for v in values if isinstance(v, dict)]
        names = sorted({k for o in objs for k in o})
        return "struct<" + ",".join(f"{n}:{merged_type([o[n] for o in objs if n in o])}" for n in names) + ">"
    if kinds == {"bigint"}:
        return "bigint"
    if kinds <= {"bigint", "double"}:
        return "double"
    if kinds == {"boolean"}:
        return "boolean"
    return "string"


def infer_record_schema(tables_dir: str) -> list[tuple]:
    values: dict[str, list] = {}
    n_records: dict[str, int] = {}
    for _, rec in data_records(tables_dir):
        names = set()
        for path, value in leaves(rec):
            names.add(snake("_".join(path)))
            values.setdefault(snake("_".join(path)), []).append(value)
        for n in names:
            n_records[n] = n_records.get(n, 0) + 1
    return [(name, merged_type(found), n_records[name]) for name, found in values.items()]


def record_field_paths(tables_dir: str) -> list[tuple]:
    run_date = {r["run_id"]: r["run_date"] for r in rows(tables_dir, "fetch_runs")}
    acc: dict[str, list] = {}
    for reply, rec in data_records(tables_dir):
        d = run_date.get(reply["run_id"])
        for name in {snake("_".join(p)) for p, _ in leaves(rec)}:
            a = acc.setdefault(name, [0, None, None])
            a[0] += 1
            if d is not None:
                a[1] = d if a[1] is None else min(a[1], d)
                a[2] = d if a[2] is None else max(a[2], d)
    return [(n, a[0], a[1], a[2]) for n, a in acc.items()]


def column_name_collisions(tables_dir: str) -> list[tuple]:
    sources: dict[str, set] = {}
    for _, rec in data_records(tables_dir):
        for p, _ in leaves(rec):
            sources.setdefault(snake("_".join(p)), set()).add(".".join(p))
    return [(n, tuple(sorted(s))) for n, s in sources.items() if len(s) > 1]


def schema_evolution_by_run(tables_dir: str) -> list[tuple]:
    run_date = {r["run_id"]: r["run_date"] for r in rows(tables_dir, "fetch_runs")}
    per_run: dict[int, set] = {}
    for reply, rec in data_records(tables_dir):
        per_run.setdefault(reply["run_id"], set()).update(snake("_".join(p)) for p, _ in leaves(rec))
    seen: set = set()
    out = []
    for run_id in sorted(per_run, key=lambda r: (run_date.get(r), r)):
        new = sorted(per_run[run_id] - seen)
        seen |= per_run[run_id]
        out.append((run_id, run_date.get(run_id), len(seen), tuple(new)))
    return out


def instant_us(text):
    """Microseconds since the epoch of ISO-8601 text with offset, None when unreadable."""
    import datetime as dt

    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})", text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        tz = dt.timezone.utc if off == "Z" else dt.timezone(
            (1 if off[0] == "+" else -1) * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6])))
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0").ljust(6, "0")), tz)
    except ValueError:
        return None
    return int(t.timestamp() * 1_000_000)


def latest_status(rows_: list[dict]) -> dict:
    """Per cleaned number: (situacao, data_atualizacao) of the latest version."""
    best = {}
    for r in rows_:
        doc = re.sub("[^0-9]", "", r["numero_perdcomp"] or "") if r["numero_perdcomp"] is not None else None
        if not doc:
            continue
        t = instant_us(r["data_atualizacao"])
        key = (-(t if t is not None else -(2**62)), r["situacao"] is not None, r["situacao"] or "",
               r["data_atualizacao"] is not None, r["data_atualizacao"] or "")
        if doc not in best or key < best[doc][0]:
            best[doc] = (key, r["situacao"], r["data_atualizacao"])
    return {d: (v[1], v[2]) for d, v in best.items()}
