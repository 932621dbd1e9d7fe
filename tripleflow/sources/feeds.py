"""Fetched RSS 2.0 and Atom feeds as entries and as link-title triples.

Each snapshot body is parsed by the standard library's XML parser inside
``mapInPandas``, one Arrow batch at a time; Spark partitions the snapshots.
Unreadable snapshots (error status, no body, broken XML, other document
types such as OPML) come out as rejects with a reason instead of failing the
job.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tripleflow.session import spread

MAX_ENTRIES = 5
TITLE_PREDICATE = "http://example.org/title"

ENTRY_SCHEMA = StructType([
    StructField("snap_id", LongType()), StructField("url", StringType()),
    StructField("pos", IntegerType()), StructField("link", StringType()),
    StructField("title", StringType()), StructField("reason", StringType()),
])


def _local(tag) -> str:
    return tag.rsplit("}", 1)[-1] if isinstance(tag, str) else ""


def _like(elem, name) -> str:
    """``name`` in the namespace of ``elem``, so that media:title is no title."""
    space, brace, _ = elem.tag.rpartition("}")
    return space + brace + name


def _child(elem, name):
    for kid in elem:
        if kid.tag == _like(elem, name):
            return kid
    return None


def _text(elem):
    return None if elem is None else "".join(elem.itertext())


def _title(elem):
    text = _text(_child(elem, "title"))
    return None if text is None else text.strip()


def _atom_link(entry):
    for kid in entry:
        if kid.tag == _like(entry, "link") and kid.get("rel") in (None, "alternate"):
            return kid.get("href")
    return None


def parse_feed(status, body, max_entries: int = MAX_ENTRIES):
    """Return (entries, reason): entries are (pos, link, title) in document order."""
    if status != 200:
        return [], f"http status {status}"
    if body is None:
        return [], "missing body"
    try:
        root = ET.fromstring(body)
    except ET.ParseError as err:
        return [], f"malformed xml: {err}"
    kind = _local(root.tag)
    if kind == "rss":
        channel = _child(root, "channel")
        if channel is None:
            return [], "rss without channel"
        items = [k for k in channel if _local(k.tag) == "item"]
        out = [(_text(_child(it, "link")), _title(it)) for it in items]
    elif kind == "feed":
        entries = [k for k in root if _local(k.tag) == "entry"]
        out = [(_atom_link(en), _title(en)) for en in entries]
    else:
        return [], f"unsupported document root {kind}"
    return [(pos, link, title) for pos, (link, title) in enumerate(out[:max_entries])], None


def _entries_batches(batches, max_entries):
    for pdf in batches:
        rows = []
        for snap_id, url, status, body in zip(pdf["snap_id"], pdf["url"], pdf["http_status"],
                                              pdf["body"]):
            entries, reason = parse_feed(status, body, max_entries)
            if reason is not None:
                rows.append((snap_id, url, None, None, None, reason))
            for pos, link, title in entries:
                rows.append((snap_id, url, pos, link, title, None))
        yield pd.DataFrame(rows, columns=[f.name for f in ENTRY_SCHEMA.fields]).astype(
            {"pos": "Int32"})


def parse_snapshots(snapshots: DataFrame, max_entries: int = MAX_ENTRIES) -> DataFrame:
    """All parse outcomes: entry rows (reason NULL) and one row per rejected snapshot."""
    cols = spread(snapshots.select("snap_id", "url", "http_status", "body"))
    return cols.mapInPandas(lambda it: _entries_batches(it, max_entries), ENTRY_SCHEMA)


def feed_entries(snapshots: DataFrame, max_entries: int = MAX_ENTRIES):
    """(entries, rejects): the first entries of each readable snapshot, and the others."""
    return split_outcomes(parse_snapshots(snapshots, max_entries))


def split_outcomes(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(entries, rejects) of what ``parse_snapshots`` returns."""
    entries = parsed.filter(F.col("reason").isNull()).drop("reason")
    rejects = parsed.filter(F.col("reason").isNotNull()).select("snap_id", "url", "reason")
    return entries, rejects


def entry_triples(entries: DataFrame) -> DataFrame:
    """(link, title-predicate, title) triples; entries lacking a link or title give none."""
    return (entries.filter(F.col("link").isNotNull() & F.col("title").isNotNull())
            .select(F.col("link").alias("s"), F.lit(TITLE_PREDICATE).alias("p"),
                    F.col("title").alias("o"), F.lit("literal").alias("o_kind"),
                    F.lit("").alias("o_datatype"), F.lit("").alias("o_lang"))
            .distinct())
