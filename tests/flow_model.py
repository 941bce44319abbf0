"""Plain-Python model of the flow-record rules, used to check the Spark jobs on small inputs."""

from __future__ import annotations

import json
import re


class Num(str):
    """A JSON number kept exactly as written."""


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return list(pairs)


def _const(name):
    raise ValueError(f"not JSON: {name}")


def loads(text):
    """Parse exactly one JSON value; objects become lists of pairs, numbers stay as written."""
    return json.loads(text, object_pairs_hook=_pairs, parse_int=Num, parse_float=Num,
                      parse_constant=_const)


def dumps(v):
    """Compact JSON text: keys in source order, numbers as written, non-ASCII unescaped."""
    if v is None:
        return "null"
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, Num):
        return str(v)
    if isinstance(v, str):
        return quote(v)
    if isinstance(v, list) and v and all(isinstance(p, tuple) for p in v):
        return "{" + ",".join(quote(k) + ":" + dumps(x) for k, x in v) + "}"
    if isinstance(v, list):
        if getattr(v, "is_object", False):
            return "{}"
        return "[" + ",".join(dumps(x) for x in v) + "]"
    raise TypeError(v)


def quote(s):
    out = ['"']
    for ch in s:
        if ch == '"':
            out.append('\\"')
        elif ch == "\\":
            out.append("\\\\")
        elif ch in "\b\f\n\r\t":
            out.append({"\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}[ch])
        elif ord(ch) < 0x20:
            out.append("\\u%04X" % ord(ch))
        else:
            out.append(ch)
    out.append('"')
    return "".join(out)


class Obj(list):
    is_object = True


def _pairs_obj(pairs):
    return Obj(_pairs(pairs))


def loads_obj(text):
    return json.loads(text, object_pairs_hook=_pairs_obj, parse_int=Num, parse_float=Num,
                      parse_constant=_const)


def is_obj(v):
    return isinstance(v, Obj)


def plain(v):
    """Text of a value as the loader sees it: strings unquoted, the rest compact JSON."""
    return v if isinstance(v, str) and not isinstance(v, Num) else dumps(v)


def classify(line):
    """(status, record) for one line."""
    if re.fullmatch(r"\s*", line):
        return "blank", None
    try:
        v = loads_obj(line)
    except ValueError:
        return "malformed", None
    if not is_obj(v):
        return "not_object", None
    d = dict(v)
    if "id" not in d or d["id"] is None or isinstance(d["id"], list):
        return "missing_id", None
    ts = d.get("ts")
    if ts is None:
        return "missing_ts", None
    if is_obj(ts):
        end = dict(ts).get("end")
        if not (isinstance(end, str) and not isinstance(end, Num)):
            return "missing_ts", None
    return "ok", v


def time_part(rec):
    ts = dict(rec)["ts"]
    if is_obj(ts):
        return re.sub(r"[- :]", "", dict(ts)["end"])
    return "3" + plain(ts)


def row_key(rec):
    i = plain(dict(rec)["id"])
    return time_part(rec) + i + "x" * max(0, 17 - len(i))


def cells(rec):
    out = {}
    for k, v in rec:
        if v is None or (isinstance(v, list) and not is_obj(v) and not v):
            continue
        if isinstance(v, str) and not isinstance(v, Num):
            out[k] = quote(v) if re.search(r"[\[{]", v) else v
        else:
            out[k] = dumps(v)
    return out


def hash_bucket(key, n=10):
    h = 1
    for b in key.encode("utf-8"):
        b = b - 256 if b >= 128 else b
        h = (31 * h + b) & 0xFFFFFFFF
    if h >= 2**31:
        h -= 2**32
    return abs(h) % n


def load(lines):
    """Merged keyed table {row_key: {qualifier: value}} from (file_path, line_no, line) rows."""
    table = {}
    for fp, ln, line in sorted(lines, key=lambda r: (r[0], r[1])):
        st, rec = classify(line)
        if st == "ok":
            table.setdefault(row_key(rec), {}).update(cells(rec))
    return table


def value_kind(v):
    if v is None:
        return "null"
    if v is True or v is False:
        return "boolean"
    if isinstance(v, Num):
        return "number"
    if isinstance(v, str):
        return "string"
    return "object" if is_obj(v) else "array"


def json_text(v):
    """Field value as JSON text, strings quoted, JSON null as the empty string."""
    return "" if v is None else dumps(v)


def city_key(rec):
    """(key, exists) of dst.city as JSON text."""
    dst = dict(rec).get("dst")
    if not is_obj(dst):
        return None, False
    d = dict(dst)
    if "city" not in d:
        return None, False
    return dumps(d["city"]), True


def leaves(v, path="$"):
    if is_obj(v):
        for k, x in v:
            yield from leaves(x, f"{path}.{k}")
    elif isinstance(v, list):
        for i, x in enumerate(v):
            yield from leaves(x, f"{path}[{i}]")
    else:
        yield path, dumps(v)


def envelope(value):
    """(status, [(pos, is_object, record_value)]) of one message value."""
    if value is None:
        return "null_value", []
    try:
        v = loads_obj(value)
    except ValueError:
        return "malformed", []
    if not is_obj(v):
        return "not_object", []
    d = dict(v)
    data = d.get("data")
    if is_obj(data):
        elems = [x for _, x in data]
    elif isinstance(data, list):
        elems = list(data)
    else:
        return "no_data", []
    return "ok", [(i, is_obj(x), x) for i, x in enumerate(elems)]


def record_status(rec):
    """Status of an already parsed element, as for a line."""
    st, _ = classify(dumps(rec))
    return st
