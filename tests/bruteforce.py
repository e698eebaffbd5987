"""Plain-Python reference computations over the raw Parquet tables, used to
check the Spark jobs on small inputs."""

from __future__ import annotations

import hashlib
import json
import math

import numpy as np
import pyarrow.parquet as pq


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def decode(value: bytes | None) -> tuple[str | None, str | None, bool]:
    """(username, tweet, is_object) of one message value."""
    if value is None:
        return None, None, False
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None, None, False
    if not isinstance(obj, dict):
        return None, None, False
    return _text(obj.get("username")), _text(obj.get("tweet")), True


def records(tables_dir: str) -> list[dict]:
    """Each message record once, decoded."""
    seen: dict = {}
    copies: dict = {}
    for r in rows(tables_dir, "post_messages"):
        k = (r["topic"], r["partition"], r["offset"])
        copies[k] = copies.get(k, 0) + 1
        seen.setdefault(k, r)
    out = []
    for k, r in seen.items():
        u, t, obj = decode(r["value"])
        out.append(
            {
                "topic": k[0], "partition": k[1], "offset": k[2], "ts": r["timestamp"],
                "subject": k[0][: -len("_posts")] if k[0].endswith("_posts") else k[0],
                "username": u, "tweet": t, "valid": bool(u) and bool(t), "copies": copies[k],
            }
        )
    return out


def baseline(*key) -> str:
    h = hashlib.md5(":".join(["42", *[str(x) for x in key]]).encode()).hexdigest()
    return "Positive" if int(h[:8], 16) % 2 else "Negative"


def share(fav: int, tot: int) -> int | None:
    if tot == 0:
        return None
    return int(math.floor(np.float32(np.float32(fav) / np.float32(tot)) * np.float32(100)))
