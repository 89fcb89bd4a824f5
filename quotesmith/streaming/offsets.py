"""Committed consumer-group offsets kept as small numbered JSON files on shared storage.

Each commit is a new file ``offsets-<n>.json`` created only if absent; the
newest one holds the group's position.  Old commits are never rewritten.
"""

import json

from pyspark.sql import SparkSession

from quotesmith.sinks.commits import put_text, read_text
from quotesmith.sinks.tables import _fs


def _commit_numbers(spark: SparkSession, group_dir: str) -> list:
    fs, root = _fs(spark, group_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("offsets-") and name.endswith(".json"):
            out.append(int(name[len("offsets-"):-len(".json")]))
    return sorted(out)


def _commit_file(group_dir: str, n: int) -> str:
    return f"{group_dir.rstrip('/')}/offsets-{n:012d}.json"


def load_commit(spark: SparkSession, group_dir: str) -> dict:
    """The group's committed offsets (partition -> next offset), empty when nothing was committed."""
    numbers = _commit_numbers(spark, group_dir)
    if not numbers:
        return {}
    text = read_text(spark, _commit_file(group_dir, numbers[-1])) or "{}"
    return {int(k): int(v) for k, v in json.loads(text).items()}


def save_commit(spark: SparkSession, group_dir: str, offsets: dict) -> None:
    """Record the group's new offsets as the next numbered commit."""
    numbers = _commit_numbers(spark, group_dir)
    n = numbers[-1] + 1 if numbers else 0
    payload = json.dumps({str(k): int(v) for k, v in sorted(offsets.items())})
    if not put_text(spark, _commit_file(group_dir, n), payload):
        raise RuntimeError(f"another consumer committed offsets for {group_dir} at the same time")
