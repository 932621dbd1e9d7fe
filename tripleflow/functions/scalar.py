"""SPARQL scalar functions over term structs, as native Spark expressions.

Terms are structs ``(value, kind, datatype, lang)``.  An expression error
is NULL; a filter drops rows whose condition is NULL, and a BIND leaves the
variable unbound.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripleflow.terms import BNODE, IRI, LITERAL, RDF_LANGSTRING


def fn_str(term: Column) -> Column:
    """STR(): IRI text or lexical form; an error (NULL) for a blank node."""
    return F.when(term["kind"] != BNODE, term["value"])


def is_blank(term: Column) -> Column:
    return term["kind"] == BNODE


def is_literal(term: Column) -> Column:
    return term["kind"] == LITERAL


def fn_lang(term: Column) -> Column:
    """LANG(): the language tag of a literal, '' when it has none."""
    return F.when(is_literal(term), term["lang"])


def fn_datatype(term: Column) -> Column:
    """DATATYPE(): the datatype IRI; plain literals are xsd:string."""
    return F.when(is_literal(term), F.when(term["datatype"] == "",
                                           F.lit("http://www.w3.org/2001/XMLSchema#string"))
                  .otherwise(term["datatype"]))


def lang_matches(tag: Column, pattern: str) -> Column:
    """LANGMATCHES(tag, pattern) with the basic filtering of RFC 4647."""
    tag = F.lower(tag)
    if pattern == "*":
        return tag != ""
    pattern = pattern.lower()
    return (tag == pattern) | tag.startswith(pattern + "-")


def regex_flags(flags: str = "") -> str:
    """Inline Java regex flags for SPARQL's REGEX flags ('i' folds Unicode case)."""
    inline = ""
    if "i" in flags:
        inline += "iu"
    for flag, java in (("s", "s"), ("m", "m"), ("x", "x")):
        if flag in flags:
            inline += java
    return f"(?{inline})" if inline else ""


#: Escapes and character classes, which stay as they are, or a ``$`` that ends the text.
_END = re.compile(r"(\\.|\[(?:\\.|[^\]\\])*\])|\$", re.DOTALL)


def java_pattern(pattern: str, flags: str = "") -> str:
    """A SPARQL pattern for Java's regular expressions; ``$`` is the end of the text, or of a line with 'm'."""
    if "m" not in flags:
        pattern = _END.sub(lambda m: m.group(1) or r"\z", pattern)
    return regex_flags(flags) + pattern


def fn_regex(text: Column, pattern: str, flags: str = "") -> Column:
    """REGEX(text, pattern, flags): unanchored match with SPARQL flags."""
    return text.rlike(java_pattern(pattern, flags))


def fn_strlang(lexical: Column, tag: str) -> Column:
    """STRLANG(lexical, tag): a language-tagged literal; the tag is stored lower-cased."""
    return F.struct(lexical.alias("value"), F.lit(LITERAL).alias("kind"),
                    F.lit(RDF_LANGSTRING).alias("datatype"), F.lit(tag.lower()).alias("lang"))


def fn_strdt(lexical: Column, datatype: str) -> Column:
    """STRDT(lexical, datatype): a typed literal."""
    return F.struct(lexical.alias("value"), F.lit(LITERAL).alias("kind"),
                    F.lit(datatype).alias("datatype"), F.lit("").alias("lang"))


def encode_for_uri(text: Column) -> Column:
    """ENCODE_FOR_URI(): all but A-Z a-z 0-9 - _ . ~ as %XX of the UTF-8 bytes."""
    # Form encoding differs in four characters only.
    coded = F.replace(F.replace(F.url_encode(text), F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A"))
    return F.replace(coded, F.lit("%7E"), F.lit("~"))


def fn_strbefore(text: Column, mark: str) -> Column:
    """STRBEFORE(): the text before the first ``mark``, '' where there is none."""
    at = F.instr(text, mark)
    return F.when(at > 0, F.substring(text, F.lit(1), at - 1)).otherwise("")


def fn_replace(text: Column, pattern: str, new: str, flags: str = "") -> Column:
    """REPLACE(): every match of ``pattern`` replaced; ``$1`` and so on stand for its groups."""
    return F.regexp_replace(text, java_pattern(pattern, flags), new)


def iri_namespace(iri: Column) -> Column:
    """The text up to and including the last '#' or '/'."""
    return F.regexp_extract(iri, r"^(.*[#/])", 1)


def iri_local_name(iri: Column) -> Column:
    """The text after the last '#' or '/' (STRAFTER of the namespace)."""
    return F.regexp_extract(iri, r"([^#/]*)$", 1)


def code_point_length(text: Column) -> Column:
    """STRLEN(): length in code points (Spark strings are UTF-8 and count characters)."""
    return F.length(text)


def fn_bnode(key: Column) -> Column:
    """BNODE(str): a blank node, the same one for the same text and apart from all others."""
    return F.struct(F.concat(F.lit("_:k"), F.sha2(key, 256)).alias("value"), F.lit(BNODE).alias("kind"),
                    F.lit("").alias("datatype"), F.lit("").alias("lang"))


def fn_sha512(text: Column) -> Column:
    return F.sha2(text, 512)


def fn_sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def fn_md5(text: Column) -> Column:
    return F.md5(text)


def fn_uuid_iri() -> Column:
    """UUID(): a fresh urn:uuid IRI."""
    return F.concat(F.lit("urn:uuid:"), F.expr("uuid()"))


def fn_struuid() -> Column:
    """STRUUID(): a fresh UUID string."""
    return F.expr("uuid()")
