"""Turtle documents to triples, one document per parse, documents in parallel.

Turtle carries state across a document (prefixes, base, multi-line strings),
so a document is the unit of work: ``mapInPandas`` decodes each body with the
small reader below and Spark spreads documents over tasks.
Very large single files should be sharded or supplied as N-Triples, which
splits by line.  A document the grammar rejects yields no triples at all and
one reject row with the error.  Blank nodes get labels unique to the
document id and stable across reruns.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripleflow.session import spread
from tripleflow.terms import (RDF, RDF_LANGSTRING, TRIPLE_COLUMNS, XSD_BOOLEAN, XSD_DECIMAL,
                              XSD_DOUBLE, XSD_INTEGER)

RDF_FIRST, RDF_REST, RDF_NIL = RDF + "first", RDF + "rest", RDF + "nil"

_BASE_CHARS = ("A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u02FF\u0370-\u037D\u037F-\u1FFF"
               "\u200C-\u200D\u2070-\u218F\u2C00-\u2FEF\u3001-\uD7FF\uF900-\uFDCF\uFDF0-\uFFFD"
               "\U00010000-\U000EFFFF")
_CHARS_U = _BASE_CHARS + "_"
_CHARS = _CHARS_U + r"\-0-9\u00B7\u0300-\u036F\u203F-\u2040"
_PLX = r"%[0-9A-Fa-f]{2}|\\[_~.\-!$&'()*+,;=/?#@%]"
_PREFIX = f"[{_BASE_CHARS}](?:[{_CHARS}.]*[{_CHARS}])?"
_LOCAL = f"(?:[{_CHARS_U}:0-9]|{_PLX})(?:(?:[{_CHARS}.:]|{_PLX})*(?:[{_CHARS}:]|{_PLX}))?"

PNAME = re.compile(f"({_PREFIX})?:({_LOCAL})?")
IRIREF = re.compile(r"<((?:[^\x00-\x20<>\"{}|^`\\]|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8})*)>")
BLANK = re.compile(f"_:([{_CHARS_U}0-9](?:[{_CHARS}.]*[{_CHARS}])?)")
LANGTAG = re.compile(r"@([a-zA-Z]+(?:-[a-zA-Z0-9]+)*)")
DOUBLE = re.compile(r"[+-]?(?:[0-9]+\.[0-9]*[eE][+-]?[0-9]+|\.[0-9]+[eE][+-]?[0-9]+"
                    r"|[0-9]+[eE][+-]?[0-9]+)")
DECIMAL = re.compile(r"[+-]?[0-9]*\.[0-9]+")
INTEGER = re.compile(r"[+-]?[0-9]+")
WS = re.compile(r"(?:[ \t\r\n]+|#[^\r\n]*)*")
# What makes a keyword the beginning of a longer name; a final dot ends the statement instead.
LONGER_NAME = re.compile(f"\\.*[{_CHARS}:]")
LONGER_TAG = re.compile("[A-Za-z0-9-]")
SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*:")
ECHAR = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}
LOCAL_ESC = re.compile(r"\\([_~.\-!$&'()*+,;=/?#@%])")
UCHAR = re.compile(r"\\u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})")


class TurtleError(ValueError):
    """The text is not a Turtle document."""


def _character(escape: re.Match) -> str:
    number = int(escape.group(1) or escape.group(2), 16)
    if number > 0x10FFFF or 0xD800 <= number < 0xE000:
        raise TurtleError(f"{escape.group(0)} is no character")
    return chr(number)


def _uchar(text: str) -> str:
    return UCHAR.sub(_character, text)


#: Scheme, authority, path, query and fragment of an IRI reference.
PARTS = re.compile(r"(?s)(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?")


def _without_dots(path: str) -> str:
    """A path with its ``.`` and ``..`` segments applied."""
    kept: list[str] = []
    segments = path.split("/")
    for segment in segments:
        if segment == "..":
            if len(kept) > 1 or kept and kept[0]:
                kept.pop()
        elif segment != ".":
            kept.append(segment)
    if segments[-1] in (".", ".."):
        kept.append("")
    return "/".join(kept)


def resolve_iri(base: str, reference: str) -> str:
    """A relative reference resolved against ``base`` as RFC 3986 lays down, for any scheme."""
    scheme, authority, path, query, _ = PARTS.fullmatch(base).groups()
    _, own_authority, own_path, own_query, fragment = PARTS.fullmatch(reference).groups()
    if own_authority is not None:
        authority, path, query = own_authority, _without_dots(own_path), own_query
    elif own_path:
        if not own_path.startswith("/"):
            folder = path[:path.rfind("/") + 1] or ("/" if authority is not None else "")
            own_path = folder + own_path
        path, query = _without_dots(own_path), own_query
    elif own_query is not None:
        query = own_query
    return "".join((f"{scheme}:" if scheme is not None else "", f"//{authority}" if authority is not None else "", path,
                    f"?{query}" if query is not None else "", f"#{fragment}" if fragment is not None else ""))


class TurtleReader:
    """Decode one Turtle document into triples in the flat triples layout."""

    def __init__(self, text: str, base: str = "", blank_prefix: str = "_:",
                 prefixes: dict[str, str] | None = None):
        self.text = text
        self.pos = 0
        self.base = base
        self.prefixes: dict[str, str] = dict(prefixes or {})
        self.blank_prefix = blank_prefix
        self.fresh = 0
        self.triples: list[tuple] = []

    # -- scanning -------------------------------------------------------------------
    def error(self, what: str):
        line = self.text.count("\n", 0, self.pos) + 1
        raise TurtleError(f"line {line}: {what}")

    def skip(self):
        self.pos = WS.match(self.text, self.pos).end()

    def peek(self, n: int = 1) -> str:
        return self.text[self.pos:self.pos + n]

    def expect(self, token: str):
        self.skip()
        if not self.text.startswith(token, self.pos):
            self.error(f"expected {token!r}")
        self.pos += len(token)

    def at_keyword(self, word: str, case_insensitive: bool = False) -> bool:
        chunk = self.text[self.pos:self.pos + len(word)]
        if (chunk.lower() if case_insensitive else chunk) != word:
            return False
        longer = LONGER_TAG if word.startswith("@") else LONGER_NAME
        return not longer.match(self.text, self.pos + len(word))

    # -- terms --------------------------------------------------------------------------
    def resolve(self, iri: str) -> str:
        if SCHEME.match(iri) or not self.base:
            return iri
        return resolve_iri(self.base, iri)

    def iri(self) -> str:
        self.skip()
        m = IRIREF.match(self.text, self.pos)
        if m:
            self.pos = m.end()
            return self.resolve(_uchar(m.group(1)))
        m = PNAME.match(self.text, self.pos)
        if m:
            prefix = m.group(1) or ""
            if prefix not in self.prefixes:
                self.error(f"undeclared prefix {prefix!r}")
            self.pos = m.end()
            return self.prefixes[prefix] + LOCAL_ESC.sub(r"\1", m.group(2) or "")
        self.error("expected an IRI")

    def new_blank(self) -> str:
        self.fresh += 1
        return f"{self.blank_prefix}g{self.fresh}"

    def labelled_blank(self, label: str) -> str:
        if self.blank_prefix == "_:":
            return "_:" + label
        return f"{self.blank_prefix}b{label}"

    def string(self) -> str:
        text, i = self.text, self.pos
        quote = text[i]
        long = text.startswith(quote * 3, i)
        i += 3 if long else 1
        out = []
        while True:
            if i >= len(text):
                self.error("unterminated string")
            ch = text[i]
            if ch == "\\":
                nxt = text[i + 1:i + 2]
                if nxt in ECHAR:
                    out.append(ECHAR[nxt])
                    i += 2
                    continue
                m = UCHAR.match(text, i)
                if not m:
                    self.error("bad escape in string")
                out.append(_character(m))
                i = m.end()
                continue
            if long:
                if text.startswith(quote * 3, i):
                    self.pos = i + 3
                    return "".join(out)
            else:
                if ch == quote:
                    self.pos = i + 1
                    return "".join(out)
                if ch in "\r\n":
                    self.error("newline in short string")
            out.append(ch)
            i += 1

    def literal(self):
        lexical = self.string()
        self.skip()
        m = LANGTAG.match(self.text, self.pos)
        if m:
            self.pos = m.end()
            return (lexical, "literal", RDF_LANGSTRING, m.group(1).lower())
        if self.text.startswith("^^", self.pos):
            self.pos += 2
            return (lexical, "literal", self.iri(), "")
        return (lexical, "literal", "", "")

    def subject(self):
        self.skip()
        if self.peek() == "(":
            self.pos += 1
            return self.read_nested([[None, []]])
        if self.text.startswith("_:", self.pos):
            return self.blank_label()
        return self.iri()

    def blank_label(self) -> str:
        m = BLANK.match(self.text, self.pos)
        if not m:
            self.error("bad blank node label")
        self.pos = m.end()
        return self.labelled_blank(m.group(1))

    def plain_object(self):
        """An object that holds no other, as (value, kind, datatype, lang)."""
        if self.pos >= len(self.text):
            self.error("expected an object")
        if self.peek() in "\"'":
            return self.literal()
        if self.text.startswith("_:", self.pos):
            return (self.blank_label(), "bnode", "", "")
        for pattern, datatype in ((DOUBLE, XSD_DOUBLE), (DECIMAL, XSD_DECIMAL), (INTEGER, XSD_INTEGER)):
            m = pattern.match(self.text, self.pos)
            if m:
                self.pos = m.end()
                return (m.group(0), "literal", datatype, "")
        for word in ("true", "false"):
            if self.at_keyword(word):
                self.pos += len(word)
                return (word, "literal", XSD_BOOLEAN, "")
        return (self.iri(), "iri", "", "")

    def emit(self, s: str, p: str, o: tuple):
        self.triples.append((s, p) + o)

    def blank_subject(self) -> str:
        """A ``[ ]`` in the place of a subject."""
        self.expect("[")
        node = self.new_blank()
        self.skip()
        if self.peek() != "]":
            self.predicate_object_list(node)
        self.expect("]")
        return node

    def collection(self, items: list[tuple]) -> tuple:
        """The triples of an RDF collection; returns it as an object."""
        rest = (RDF_NIL, "iri", "", "")
        for item in reversed(items):
            node = self.new_blank()
            self.emit(node, RDF_FIRST, item)
            self.emit(node, RDF_REST, rest)
            rest = (node, "bnode", "", "")
        return rest

    def verb(self) -> str:
        self.skip()
        if self.at_keyword("a"):
            self.pos += 1
            return RDF + "type"
        return self.iri()

    def next_predicate(self, predicate: str) -> str | None:
        """What the next object belongs to after one of ``predicate``; None at the end of the list."""
        self.skip()
        if self.peek() == ",":
            self.pos += 1
            return predicate
        if self.peek() != ";":
            return None
        while self.peek() == ";":
            self.pos += 1
            self.skip()
        return None if self.peek() in (".", "]", "") else self.verb()

    def predicate_object_list(self, subject: str):
        self.read_nested([[subject, self.verb()]])

    def read_nested(self, levels: list[list]) -> str:
        """Read objects until the first of ``levels`` ends; returns its node.

        A level is a node with the predicate being read, or None with the items
        of a collection.  Whatever opens inside becomes a level of its own, so
        nesting may be of any depth.
        """
        while True:
            self.skip()
            node, state = levels[-1]
            mark = self.peek()
            if mark == ")" and node is None:
                self.pos += 1
                levels.pop()
                value = self.collection(state)
                if not levels:
                    return value[0]
            elif mark == "(":
                self.pos += 1
                levels.append([None, []])
                continue
            elif mark == "[":
                self.pos += 1
                value = (self.new_blank(), "bnode", "", "")
                self.skip()
                if self.peek() != "]":
                    levels.append([value[0], self.verb()])
                    continue
                self.pos += 1
            else:
                value = self.plain_object()
            while levels[-1][0] is not None:
                node, state = levels[-1]
                self.emit(node, state, value)
                levels[-1][1] = self.next_predicate(state)
                if levels[-1][1] is not None:
                    break
                levels.pop()
                if not levels:
                    return node
                self.expect("]")
                value = (node, "bnode", "", "")
            else:
                levels[-1][1].append(value)

    # -- statements -----------------------------------------------------------------
    def directive(self) -> bool:
        if self.peek() == "@":
            if self.at_keyword("@prefix"):
                self.pos += len("@prefix")
                self.prefix_decl()
                self.expect(".")
                return True
            if self.at_keyword("@base"):
                self.pos += len("@base")
                self.base = self.iri()
                self.expect(".")
                return True
            self.error("unknown directive")
        if self.at_keyword("prefix", case_insensitive=True):
            self.pos += len("prefix")
            self.prefix_decl()
            return True
        if self.at_keyword("base", case_insensitive=True):
            self.pos += len("base")
            self.base = self.iri()
            return True
        return False

    def prefix_decl(self):
        self.skip()
        m = re.compile(f"({_PREFIX})?:").match(self.text, self.pos)
        if not m:
            self.error("expected a prefix name")
        self.pos = m.end()
        self.skip()
        m2 = IRIREF.match(self.text, self.pos)
        if not m2:
            self.error("expected the prefix IRI")
        self.pos = m2.end()
        self.prefixes[m.group(1) or ""] = self.resolve(_uchar(m2.group(1)))

    def parse(self) -> list[tuple]:
        while True:
            self.skip()
            if self.pos >= len(self.text):
                return self.triples
            if self.directive():
                continue
            if self.peek() == "[":
                node = self.blank_subject()
                self.skip()
                if self.peek() != ".":
                    self.predicate_object_list(node)
            else:
                self.predicate_object_list(self.subject())
            self.expect(".")


def parse_turtle(text: str, base: str = "", blank_prefix: str = "_:") -> list[tuple]:
    """Parse one document; raises TurtleError when the grammar rejects it."""
    return TurtleReader(text, base, blank_prefix).parse()


PARSED_SCHEMA = StructType(
    [StructField("doc_id", LongType())]
    + [StructField(c, StringType()) for c in TRIPLE_COLUMNS]
    + [StructField("error", StringType())])


#: Parsed rows that a worker gathers before it hands them on.
FRAME_ROWS = 10_000


def _outcome(doc_id, body, parse) -> list[tuple]:
    """The triple rows of one document, or one row with the error."""
    nothing = (None,) * len(TRIPLE_COLUMNS)
    if body is None:
        return [(doc_id, *nothing, "missing file")]
    try:
        return [(doc_id, *triple, None) for triple in parse(doc_id, body)]
    except ValueError as err:
        return [(doc_id, *nothing, f"malformed: {err}")]


def _outcomes(batches, parse):
    """What ``parse`` (doc_id, body) makes of each document, in frames of FRAME_ROWS rows at most."""
    names = [f.name for f in PARSED_SCHEMA.fields]
    rows = []
    for pdf in batches:
        for doc_id, body in zip(pdf["doc_id"], pdf["body"]):
            rows += _outcome(doc_id, body, parse)
            while len(rows) >= FRAME_ROWS:
                yield pd.DataFrame(rows[:FRAME_ROWS], columns=names)
                del rows[:FRAME_ROWS]
    yield pd.DataFrame(rows, columns=names)


def _parse_batches(batches, scoped: bool):
    return _outcomes(batches, lambda doc_id, body: parse_turtle(body, "", f"_:d{doc_id}x" if scoped else "_:"))


def _parse_block_batches(batches, header: str):
    reader = TurtleReader(header)
    reader.parse()
    return _outcomes(batches, lambda _, body: TurtleReader(body, reader.base, "_:", reader.prefixes).parse())


def parse_blocks(blocks: DataFrame, header: str) -> DataFrame:
    """Parse (doc_id, body) statements that all follow one shared prefix header.

    The header is read once per batch; blank-node labels are kept as written.
    """
    return spread(blocks.select("doc_id", "body")).mapInPandas(
        lambda it: _parse_block_batches(it, header), PARSED_SCHEMA)


def parse_documents(docs: DataFrame, scoped: bool = True) -> DataFrame:
    """All parse outcomes of (doc_id, body) rows: triple rows, or one error row per document."""
    return spread(docs.select("doc_id", "body")).mapInPandas(
        lambda it: _parse_batches(it, scoped), PARSED_SCHEMA)


def read_turtle_docs(docs: DataFrame, on_error: str = "skip", scoped: bool = True):
    """(triples, rejects) for a table of documents (doc_id, path, body).

    ``on_error='fail'`` raises if any document is missing or malformed, before
    anything is written.
    """
    parsed = parse_documents(docs, scoped)
    triples = parsed.filter(F.col("error").isNull()).select(*TRIPLE_COLUMNS).distinct()
    rejects = (parsed.filter(F.col("error").isNotNull()).select("doc_id", "error")
               .join(docs.select("doc_id", "path"), "doc_id").select("doc_id", "path", "error"))
    if on_error == "fail":
        first = rejects.limit(1).collect()
        if first:
            raise TurtleError(f"{first[0].path}: {first[0].error}")
    return triples, rejects


def read_turtle(spark, paths, on_error: str = "fail"):
    """Read Turtle files (one document per file); a missing or malformed file raises by default."""
    if isinstance(paths, str):
        paths = [paths]
    docs = (spark.read.text(paths, wholetext=True)
            .select(F.input_file_name().alias("path"), F.col("value").alias("body"))
            .withColumn("doc_id", F.xxhash64("path")))
    return read_turtle_docs(docs, on_error)
